WITH failed AS (
    SELECT cluster_id, name, poll_ts AS failed_ts, labels['spark-app-selector'] AS app_id,
           labels['spark-exec-id'] AS executor_id
    FROM pod_sightings
    WHERE role = 'executor' AND status = 'Failed'
    QUALIFY poll_id = min(poll_id) OVER (PARTITION BY cluster_id, name)
)
SELECT f.*, e.removed_reason,
       (SELECT count(*) FROM log_tasks t
        WHERE t.app_id = f.app_id AND t.executor_id = f.executor_id AND reason = 'ExecutorLostFailure') AS lost_tasks,
       (SELECT min(later.added_ms) FROM log_executors later
        WHERE later.app_id = f.app_id AND later.added_ms >= e.removed_ms) - e.removed_ms AS replacement_ms
FROM failed f
LEFT JOIN log_executors e ON e.app_id = f.app_id AND e.executor_id = f.executor_id
