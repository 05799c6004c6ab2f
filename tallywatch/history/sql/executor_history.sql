SELECT app_id, executor_id, cores, epoch_ms(added_ms) AT TIME ZONE 'UTC' AS added_ts,
       epoch_ms(ended_ms) AT TIME ZONE 'UTC' AS ended_ts, removed_reason, count(task_id) AS tasks,
       count(*) FILTER (reason <> 'Success') AS unsuccessful_tasks, coalesce(sum(duration_ms), 0)::BIGINT AS task_ms,
       coalesce(sum(t.gc_ms), 0)::BIGINT AS gc_ms,
       CASE WHEN cores * (ended_ms - added_ms) > 0 THEN task_ms / (cores * (ended_ms - added_ms)) END AS utilisation
FROM (SELECT *, coalesce(removed_ms, end_ms) AS ended_ms FROM log_executors JOIN log_applications USING (app_id))
LEFT JOIN log_tasks t USING (app_id, executor_id)
WHERE added_ms IS NOT NULL
GROUP BY app_id, executor_id, cores, added_ms, ended_ms, removed_reason
