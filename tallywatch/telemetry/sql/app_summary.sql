SELECT cluster_id, poll_id, poll_ts, connected, app_id, job_rows AS job_count, stage_rows AS stage_count
FROM telemetry_ingest
