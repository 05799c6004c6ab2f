SELECT cluster_id, poll_id, f.poll_ts, count(*) FILTER (role = 'executor' AND status <> 'Succeeded') AS executor_pods,
       count(*) FILTER (role IN ('jupyter', 'driver')) > 0 AS driver_present,
       count(*) FILTER (role = 'minio' AND status = 'Running') > 0 AS storage_running
FROM pod_fetches f
LEFT JOIN pod_table USING (cluster_id, poll_id)
GROUP BY 1, 2, 3
