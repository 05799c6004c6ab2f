SELECT app_id, stage_id, attempt_id, n AS tasks, durations[1] AS min_ms, durations[(n + 3) // 4] AS p25_ms,
       durations[(n + 1) // 2] AS median_ms, durations[(3 * n + 3) // 4] AS p75_ms, durations[n] AS max_ms,
       reads[(n + 1) // 2] AS median_shuffle_read, reads[n] AS max_shuffle_read,
       max_shuffle_read / nullif(median_shuffle_read, 0) AS read_skew, disk_spill_bytes
FROM (
    SELECT app_id, stage_id, attempt_id, count(*) AS n, list_sort(list(duration_ms)) AS durations,
           list_sort(list(remote_read + local_read)) AS reads, sum(spilled)::BIGINT AS disk_spill_bytes
    FROM log_tasks
    WHERE reason = 'Success'
    GROUP BY ALL
)
