SELECT cluster_id, date_trunc('minute', poll_ts) - to_minutes(minutes_back) AS period_start,
       count(DISTINCT name) AS failed_pods, min(poll_ts) AS first_ts, max(poll_ts) AS last_ts
FROM (SELECT *, unnest(range(5)) AS minutes_back FROM pod_sightings WHERE status = 'Failed')
GROUP BY 1, 2
HAVING failed_pods >= 2
