WITH last_summary AS (
    SELECT * FROM cluster_summary QUALIFY poll_id = max(poll_id) OVER (PARTITION BY cluster_id)
), newest AS (
    SELECT cluster_id, count(*) AS n, arg_min(message, position) AS last_message FROM recent_events GROUP BY ALL
)
SELECT cluster_id, coalesce(p.n, 0) AS pod_count, coalesce(executor_pods, 0) AS executor_pods,
       coalesce(driver_present, false) AS driver_present, coalesce(storage_running, false) AS storage_running,
       connected, app_id, job_count, stage_count, shuffle_write_bytes,
       coalesce(newest.n, 0) AS event_count, last_message
FROM driver_status_watcher
LEFT JOIN (SELECT cluster_id, count(*) AS n FROM pod_watcher GROUP BY ALL) p USING (cluster_id)
LEFT JOIN last_summary USING (cluster_id)
LEFT JOIN newest USING (cluster_id)
