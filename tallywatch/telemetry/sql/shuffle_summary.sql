WITH written AS (
    SELECT cluster_id, poll_id, sum(total_shuffle_write)::BIGINT AS total,
           bool_or(total_shuffle_write > 0) AS some_wrote
    FROM executor_snapshots GROUP BY ALL
), writing AS (
    SELECT DISTINCT cluster_id, poll_id FROM stage_snapshots WHERE status = 'ACTIVE' AND shuffle_write_bytes > 0
)
SELECT cluster_id, poll_id, poll_ts, app_id, coalesce(total, 0) AS shuffle_write_bytes, shown AS shuffle_text,
       coalesce(some_wrote, false) AS has_shuffle, writing.poll_id IS NOT NULL AS active_shuffle
FROM polls
LEFT JOIN written USING (cluster_id, poll_id)
LEFT JOIN writing USING (cluster_id, poll_id)
JOIN byte_texts ON bytes = coalesce(total, 0)
WHERE app_id IS NOT NULL
