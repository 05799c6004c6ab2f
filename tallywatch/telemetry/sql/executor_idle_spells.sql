SELECT cluster_id, app_id, executor_id, min(poll_id) AS first_poll_id, arg_min(poll_ts, poll_id) AS start_ts,
       arg_max(poll_ts, poll_id) AS end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS idle_seconds,
       arg_max(total_shuffle_write, poll_id) > 0 AS holds_shuffle
FROM (
    SELECT *, is_active AND active_tasks = 0 AS idle,
           row_number() OVER (PARTITION BY cluster_id, app_id, executor_id ORDER BY poll_id)
           - row_number() OVER (PARTITION BY cluster_id, app_id, executor_id, idle, total_tasks ORDER BY poll_id) AS run
    FROM executor_snapshots
    WHERE executor_id <> 'driver'
)
WHERE idle
GROUP BY cluster_id, app_id, executor_id, total_tasks, run
HAVING idle_seconds >= 120
