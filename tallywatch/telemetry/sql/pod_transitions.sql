WITH changes AS (
    SELECT s.cluster_id, s.poll_id, s.name, s.poll_ts, s.role, earlier.status AS previous_status, s.status,
           CASE WHEN s.status = 'Failed' THEN 'failed'
                WHEN s.role NOT IN ('driver', 'executor') THEN NULL
                WHEN s.status = 'Pending' THEN 'creating'
                WHEN s.status = 'Running' THEN 'started'
                WHEN s.status = 'Succeeded' THEN if(s.role = 'driver', 'completed', 'destroyed') END AS action
    FROM pod_sightings s
    LEFT JOIN pod_sightings earlier
        ON earlier.cluster_id = s.cluster_id AND earlier.name = s.name AND earlier.fetch_no = s.fetch_no - 1
    WHERE earlier.status IS DISTINCT FROM s.status
)
SELECT * EXCLUDE (subject),
       CASE action WHEN 'failed' THEN '[ERROR] Pod [' || name || '] failed'
                   WHEN 'creating' THEN '[PENDING] ' || subject || ' creating...'
                   WHEN 'started' THEN '[' || upper(role) || '] ' || subject || ' started'
                   ELSE '[OK] ' || subject || ' ' || action END AS message
FROM (SELECT *, upper(role[1]) || role[2:] || ' Pod [' || name || ']' AS subject FROM changes)
WHERE action IS NOT NULL
