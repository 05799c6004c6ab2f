SELECT app_id, job_id, epoch_ms(submitted_ms) AT TIME ZONE 'UTC' AS submitted_ts,
       epoch_ms(completed_ms) AT TIME ZONE 'UTC' AS completed_ts, completed_ms - submitted_ms AS duration_ms,
       result IS NOT DISTINCT FROM 'JobSucceeded' AS succeeded
FROM log_jobs
WHERE completed_ms IS NOT NULL
