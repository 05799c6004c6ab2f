WITH submissions AS (
    SELECT app_id, ids[1]::INT AS stage_id, ids[2]::INT AS attempt_id, at_ms
    FROM log_records WHERE kind = 'StageSubmitted'
)
SELECT app_id, job_id, epoch_ms(submitted_ms) AT TIME ZONE 'UTC' AS submitted_ts,
       min(launch_ms - submitted_ms) AS wait_ms
FROM (SELECT *, unnest(stage_ids) AS stage_id FROM log_jobs)
JOIN submissions USING (app_id, stage_id)
JOIN log_tasks USING (app_id, stage_id, attempt_id)
WHERE at_ms >= submitted_ms AND (completed_ms IS NULL OR at_ms <= completed_ms)
GROUP BY 1, 2, 3
