WITH levels AS (
    SELECT cluster_id, poll_id, f.poll_ts, count(*) FILTER (role = 'executor' AND status = 'Running') AS running,
           count(*) FILTER (role = 'executor' AND status IN ('Pending', 'ContainerCreating')) AS pending
    FROM pod_fetches f
    LEFT JOIN pod_sightings USING (cluster_id, poll_id)
    GROUP BY 1, 2, 3
)
SELECT cluster_id, poll_id, poll_ts, previous_running, running, pending,
       if(running > previous_running, 'up', 'down') AS direction,
       (lead(epoch_us(poll_ts)) OVER (PARTITION BY cluster_id ORDER BY poll_id) - epoch_us(poll_ts)) / 1e6
           AS held_seconds
FROM (SELECT *, lag(running, 1, 0) OVER (PARTITION BY cluster_id ORDER BY poll_id) AS previous_running FROM levels)
WHERE running <> previous_running
