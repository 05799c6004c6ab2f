SELECT cluster_id, poll_id, name, poll_ts, status, role, ready, created FROM pod_table
