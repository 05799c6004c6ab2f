WITH waits AS (
    SELECT app_id, queued_ms, launch_ms, max(launch_ms) OVER (
        PARTITION BY app_id ORDER BY queued_ms RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier_end
    FROM log_tasks
    JOIN log_attempts USING (app_id, stage_id, attempt_id)
    WHERE task_attempt = 0 AND launch_ms > queued_ms
), placed AS (
    SELECT *, max(CASE WHEN earlier_end IS NULL OR earlier_end < queued_ms THEN queued_ms END)
        OVER (PARTITION BY app_id ORDER BY queued_ms) AS start_ms
    FROM waits
), queues AS (
    SELECT app_id, start_ms, count(*) AS waiting
    FROM (SELECT DISTINCT app_id, start_ms, queued_ms AS instant FROM placed)
    JOIN placed USING (app_id, start_ms)
    WHERE queued_ms <= instant AND instant < launch_ms
    GROUP BY app_id, start_ms, instant
), spells AS (
    SELECT app_id, start_ms, max(launch_ms) - start_ms AS spell_ms, count(*) AS tasks,
           sum(launch_ms - queued_ms)::BIGINT AS wait_ms
    FROM placed
    GROUP BY app_id, start_ms
)
SELECT app_id, epoch_ms(start_ms) AT TIME ZONE 'UTC' AS start_ts, spell_ms, tasks, wait_ms, peak_waiting,
       count(*) FILTER (added_ms <= start_ms AND (removed_ms IS NULL OR removed_ms > start_ms)) AS executors_at_start,
       count(*) FILTER (added_ms - start_ms BETWEEN 1 AND spell_ms) AS executors_added,
       min(added_ms - start_ms) FILTER (added_ms - start_ms BETWEEN 1 AND spell_ms) AS scale_up_ms
FROM spells
JOIN (SELECT app_id, start_ms, max(waiting) AS peak_waiting FROM queues GROUP BY ALL) USING (app_id, start_ms)
LEFT JOIN log_executors USING (app_id)
WHERE spell_ms >= 1000
GROUP BY 1, 2, 3, 4, 5, 6
