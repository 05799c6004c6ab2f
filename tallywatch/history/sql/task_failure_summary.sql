SELECT app_name, reason, error_class, count(*) AS failures, count(DISTINCT app_id) AS apps,
       sum(duration_ms)::BIGINT AS lost_ms, count(*) FILTER (made_good) AS recovered
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM log_tasks retry
        WHERE retry.app_id = t.app_id AND retry.stage_id = t.stage_id AND retry.attempt_id = t.attempt_id
            AND retry.task_index = t.task_index AND retry.task_attempt > t.task_attempt AND retry.reason = 'Success'
    ) AS made_good
    FROM log_tasks t
    WHERE reason <> 'Success'
)
JOIN log_applications USING (app_id)
GROUP BY ALL
