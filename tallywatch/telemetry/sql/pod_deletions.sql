SELECT s.cluster_id, f.poll_id, s.name, f.poll_ts, s.poll_id AS last_seen_poll_id, s.role, s.status AS last_status,
       '[OK] ' || CASE s.role WHEN 'driver' THEN 'Driver' WHEN 'executor' THEN 'Executor' END
           || ' Pod [' || s.name || '] destroyed' AS message
FROM pod_sightings s
JOIN pod_fetches f ON f.cluster_id = s.cluster_id AND f.fetch_no = s.fetch_no + 1
ANTI JOIN pod_sightings later ON later.cluster_id = s.cluster_id AND later.name = s.name AND later.poll_id = f.poll_id
