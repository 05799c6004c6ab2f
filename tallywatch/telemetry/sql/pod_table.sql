-- Per good fetch, each pod's last sighting so far, unless a fetch since then came over 5 s after the first miss.
WITH reaches AS (
    SELECT *, lead(fetch_no, 1, 9223372036854775807)
        OVER (PARTITION BY cluster_id, name ORDER BY fetch_no) AS seen_again
    FROM pod_sightings
)
SELECT cluster_id, poll_id, name, poll_ts, status, role, ready, created, labels, poll_id AS last_seen_poll_id
FROM pod_sightings
UNION ALL
SELECT f.cluster_id, f.poll_id, s.name, f.poll_ts, 'removing', s.role, s.ready, s.created, s.labels, s.poll_id
FROM reaches s
JOIN pod_fetches f ON f.cluster_id = s.cluster_id AND f.fetch_no > s.fetch_no AND f.fetch_no < s.seen_again
WHERE s.seen_again > s.fetch_no + 1
WINDOW absence AS (PARTITION BY s.cluster_id, s.name, s.fetch_no ORDER BY f.fetch_no)
QUALIFY max(f.poll_ts) OVER absence <= first_value(f.poll_ts) OVER absence + INTERVAL 5 SECOND
