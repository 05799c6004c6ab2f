WITH shares AS (
    SELECT host, count(*) AS n, count(*) FILTER (reason NOT IN ('Success', 'TaskKilled')) AS failed,
           sum(n) OVER attempt AS total, sum(failed) OVER attempt / total AS rate
    FROM log_tasks
    WHERE host IS NOT NULL
    GROUP BY app_id, stage_id, attempt_id, host
    WINDOW attempt AS (PARTITION BY app_id, stage_id, attempt_id)
)
SELECT host, sum(n)::BIGINT AS tasks, sum(failed)::BIGINT AS failures, sum(n * rate) AS expected_failures,
       (failures - expected_failures)
           / nullif(sqrt(sum(n * rate * (1 - rate) * (total - n) / nullif(total - 1, 0))), 0) AS excess,
       coalesce(round(excess, 6) > 3, false) AS suspect
FROM shares
GROUP BY host
