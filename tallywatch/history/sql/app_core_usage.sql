WITH levels AS (
    SELECT app_id, at_ms, sum(sum(step)) OVER by_time AS running, lead(at_ms) OVER by_time - at_ms AS held_ms
    FROM (
        SELECT app_id, unnest([launch_ms, finish_ms]) AS at_ms, unnest([1, -1]) AS step
        FROM log_tasks WHERE duration_ms > 0
    )
    GROUP BY app_id, at_ms
    WINDOW by_time AS (PARTITION BY app_id ORDER BY at_ms)
)
SELECT app_id, sum(running * held_ms)::BIGINT AS task_ms, sum(held_ms)::BIGINT AS busy_ms,
       max(running)::BIGINT AS peak_tasks,
       epoch_ms(first(at_ms ORDER BY running DESC, at_ms)) AT TIME ZONE 'UTC' AS peak_ts,
       task_ms / busy_ms AS mean_tasks
FROM levels
WHERE running > 0
GROUP BY app_id
