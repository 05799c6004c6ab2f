SELECT cluster_id, poll_id, name, poll_ts, status, ready
FROM pod_table
WHERE role = 'executor' AND status <> 'Succeeded'
