WITH sites AS (
    SELECT app_name, call_site, count(DISTINCT app_id) AS runs, count(*) AS tasks, sum(duration_ms)::BIGINT AS task_ms,
           sum(if(reason = 'Success', 0, duration_ms))::BIGINT AS wasted_ms,
           sum(if(reason = 'Success', ran_ms, 0))::BIGINT AS run_ms,
           sum(if(reason = 'Success', gc_ms, 0))::BIGINT AS gc_ms,
           sum(if(reason = 'Success', cpu_ns, 0)) / 1e6 AS cpu_ms
    FROM log_tasks
    LEFT JOIN log_attempts USING (app_id, stage_id, attempt_id)
    JOIN log_applications USING (app_id)
    GROUP BY app_name, call_site
)
SELECT *, task_ms - wasted_ms - run_ms AS overhead_ms,
       task_ms / nullif(sum(task_ms) OVER (PARTITION BY app_name), 0) AS time_share
FROM sites
