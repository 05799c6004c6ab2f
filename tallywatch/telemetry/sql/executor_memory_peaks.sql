SELECT cluster_id, app_id, executor_id, count(*) OVER executor AS sightings, memory_used AS peak_bytes,
       poll_ts AS peak_ts, max_memory, CASE WHEN max_memory > 0 THEN memory_used / max_memory END AS peak_share,
       count(*) FILTER (max_memory > 0 AND 10 * memory_used >= 9 * max_memory) OVER executor AS tight_sightings
FROM executor_snapshots
WINDOW executor AS (PARTITION BY cluster_id, app_id, executor_id)
QUALIFY row_number() OVER (executor ORDER BY memory_used DESC, poll_id) = 1
