WITH successes AS (
    SELECT *, input_read + remote_read + local_read AS bytes_read FROM log_tasks WHERE reason = 'Success'
), medians AS (
    SELECT app_id, stage_id, attempt_id, list_sort(list(duration_ms))[(count(*) + 1) // 2] AS median_ms,
           list_sort(list(bytes_read))[(count(*) + 1) // 2] AS median_bytes
    FROM successes
    GROUP BY ALL
)
SELECT app_id, task_id, stage_id, attempt_id, executor_id, duration_ms, median_ms, bytes_read,
       if(2 * bytes_read > 3 * median_bytes, 'data', 'other') AS cause
FROM successes
JOIN medians USING (app_id, stage_id, attempt_id)
WHERE 2 * duration_ms > 3 * median_ms
