WITH lives AS (
    SELECT cluster_id, name, min(poll_id) AS first_poll_id, arg_min(poll_ts, poll_id) AS first_seen_ts,
           count(*) AS sightings, arg_max(role, poll_id) AS role, arg_max(status, poll_id) AS last_status,
           arg_min(poll_ts, poll_id) FILTER (status = 'Running') AS running_ts, max(fetch_no) + 1 AS fetch_no
    FROM (SELECT *, fetch_no - row_number() OVER (PARTITION BY cluster_id, name ORDER BY poll_id) AS life
          FROM pod_sightings)
    GROUP BY cluster_id, name, life
)
SELECT lives.* EXCLUDE (running_ts, fetch_no),
       (epoch_us(running_ts) - epoch_us(first_seen_ts)) / 1e6 AS startup_seconds,
       f.poll_ts AS gone_ts, (epoch_us(f.poll_ts) - epoch_us(first_seen_ts)) / 1e6 AS lifetime_seconds
FROM lives
LEFT JOIN pod_fetches f USING (cluster_id, fetch_no)
