WITH starts AS (
    SELECT make_timestamp(epoch_us(first_seen_ts))::DATE AS start_date, life.role, count(*) AS pods,
           count(startup_seconds) AS started, list_sort(list(round(startup_seconds * 1000)::BIGINT)) AS waits
    FROM pod_lifecycles life
    JOIN pod_sightings s ON s.cluster_id = life.cluster_id AND s.name = life.name AND s.poll_id = first_poll_id
    WHERE s.status IN ('Pending', 'ContainerCreating')
    GROUP BY 1, 2
)
SELECT * EXCLUDE (waits), waits[(started + 1) // 2] AS p50_ms, waits[(95 * started + 99) // 100] AS p95_ms,
       waits[started] AS max_ms
FROM starts
