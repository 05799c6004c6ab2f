-- The good pods fetches, numbered without gaps within each cluster.
SELECT cluster_id, poll_id, poll_ts, pods, row_number() OVER (PARTITION BY cluster_id ORDER BY poll_id) AS fetch_no
FROM polls
WHERE pods IS NOT NULL
