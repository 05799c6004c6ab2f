-- The display text of every byte count that a report shows.
WITH counts AS (
    SELECT unnest([memory_used, max_memory]) AS bytes FROM executor_snapshots
    UNION SELECT sum(total_shuffle_write) FROM executor_snapshots GROUP BY cluster_id, poll_id
    UNION SELECT 0
), scaled AS (
    SELECT bytes, len([p FOR p IN [1, 2, 3, 4, 5] IF bytes >= 1::HUGEINT << 10 * p]) AS steps,
           1::HUGEINT << 10 * steps AS unit, (20 * bytes + unit) // (2 * unit) AS tenths
    FROM counts
)
SELECT bytes, CASE WHEN bytes = 0 THEN '0 B'
    ELSE concat(tenths // 10, '.', tenths % 10, ' ', ['B', 'KB', 'MB', 'GB', 'TB', 'PB'][steps + 1]) END AS shown
FROM scaled
