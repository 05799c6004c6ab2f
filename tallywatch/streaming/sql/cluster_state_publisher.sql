WITH fetched AS (
    SELECT cluster_id, arg_max(app_id, poll_id) FILTER (app_id IS NOT NULL) AS app_id,
           max(poll_id) FILTER (jobs IS NOT NULL) AS jobs_poll, max(poll_id) FILTER (stages IS NOT NULL) AS stages_poll,
           max(poll_id) FILTER (executors IS NOT NULL) AS executors_poll
    FROM polls
    GROUP BY cluster_id
)
SELECT w.cluster_id, 'pod' AS section, w.name AS entry, w.status, s.labels AS detail,
       NULL::BIGINT AS completed_tasks, NULL::BIGINT AS total_tasks
FROM pod_watcher w
JOIN pod_snapshots s ON (s.cluster_id, s.name, s.poll_id) = (w.cluster_id, w.name, w.last_seen_poll_id)
UNION ALL
SELECT cluster_id, 'connection', 'driver', if(connected, 'connected', 'disconnected'), app_id, NULL, NULL
FROM driver_status_watcher
UNION ALL
SELECT cluster_id, 'job', job_id::VARCHAR, status, NULL, num_completed_tasks, num_tasks
FROM job_snapshots JOIN fetched USING (cluster_id, app_id) WHERE poll_id = jobs_poll
UNION ALL
SELECT cluster_id, 'stage', stage_id || '.' || attempt_id, status, NULL, num_complete_tasks, num_tasks
FROM stage_snapshots JOIN fetched USING (cluster_id, app_id) WHERE poll_id = stages_poll
UNION ALL
SELECT cluster_id, 'executor', executor_id, if(is_active, 'active', 'inactive'), NULL, completed_tasks, total_tasks
FROM executor_snapshots JOIN fetched USING (cluster_id, app_id) WHERE poll_id = executors_poll
UNION ALL
SELECT cluster_id, 'event', position::VARCHAR, action, message, NULL, NULL FROM recent_events
