WITH counts AS (
    SELECT app_id, count(*) FILTER (kind = 'JobStart') AS jobs, count(*) FILTER (kind = 'StageCompleted') AS attempts,
           count(*) FILTER (kind = 'TaskEnd') AS tasks
    FROM log_records GROUP BY ALL
), damage AS (
    SELECT app_id, count(*) FILTER (NOT intact AND trim(line, ' ') <> '') AS broken_lines FROM log_lines GROUP BY ALL
)
SELECT app_id, app_name, app_user, epoch_ms(start_ms) AT TIME ZONE 'UTC' AS start_ts,
       epoch_ms(end_ms) AT TIME ZONE 'UTC' AS end_ts, end_ms - start_ms AS duration_ms, end_ms IS NOT NULL AS completed,
       coalesce(jobs, 0) AS jobs, coalesce(attempts, 0) AS stage_attempts, coalesce(tasks, 0) AS tasks, broken_lines
FROM log_applications
LEFT JOIN counts USING (app_id)
JOIN damage USING (app_id)
