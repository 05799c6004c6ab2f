SELECT cluster_id, poll_id, 'application' AS kind, 0 AS pos, app_id, app_id AS entry_id, NULL::VARCHAR AS status
FROM polls WHERE app_id IS NOT NULL
UNION ALL
SELECT cluster_id, poll_id, 'job', pos, app_id, job_id::VARCHAR, status
FROM job_snapshots WHERE pos < 20
UNION ALL
SELECT cluster_id, poll_id, 'stage', pos, app_id, stage_id || '.' || attempt_id, status
FROM stage_snapshots WHERE pos < 20
