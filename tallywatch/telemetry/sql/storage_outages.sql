WITH down AS (
    SELECT cluster_id, poll_id, poll_ts, fetch_no,
           fetch_no - row_number() OVER (PARTITION BY cluster_id ORDER BY poll_id) AS run
    FROM pod_fetches
    ANTI JOIN (SELECT * FROM pod_sightings WHERE role = 'minio' AND status = 'Running') USING (cluster_id, poll_id)
), outages AS (
    SELECT cluster_id, min(poll_id) AS first_poll_id, arg_min(down.poll_ts, poll_id) AS start_ts,
           max(down.fetch_no) + 1 AS fetch_no, count(DISTINCT poll_id) AS polls,
           count(DISTINCT name) FILTER (role = 'executor' AND status = 'Running') AS exposed_executors,
           count(DISTINCT name) FILTER (status = 'Failed') AS failed_pods
    FROM down
    LEFT JOIN pod_sightings USING (cluster_id, poll_id)
    GROUP BY cluster_id, run
)
SELECT cluster_id, first_poll_id, start_ts, f.poll_ts AS recovered_ts, o.polls, exposed_executors, failed_pods
FROM outages o
LEFT JOIN pod_fetches f USING (cluster_id, fetch_no)
