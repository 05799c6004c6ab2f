SELECT cluster_id, poll_id, stage_id, attempt_id, poll_ts, app_id, shuffle_write_bytes,
       '[SHUFFLE] Stage ' || stage_id || ' triggered — data exchange between executors' AS message
FROM stage_steps
WHERE earlier_shuffle_write_bytes = 0 AND shuffle_write_bytes > 0
