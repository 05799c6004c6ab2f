SELECT cluster_id, name, status, role, ready, created, last_seen_poll_id
FROM pod_table
JOIN (SELECT cluster_id, max(poll_id) AS poll_id FROM pod_fetches GROUP BY ALL) USING (cluster_id, poll_id)
