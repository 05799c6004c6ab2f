WITH attempts AS (
    SELECT * FROM stage_snapshots QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY cluster_id, poll_id, stage_id)
)
SELECT j.cluster_id, j.poll_id, j.job_id, j.app_id,
       CASE WHEN j.num_tasks > 0 THEN j.num_completed_tasks / j.num_tasks END AS progress,
       len(list_distinct(j.stage_ids)) AS stages_listed, count(*) FILTER (s.status = 'ACTIVE') AS stages_active,
       count(*) FILTER (s.status IN ('COMPLETE', 'SKIPPED')) AS stages_done,
       stages_listed - count(s.stage_id) AS stages_unknown,
       coalesce(sum(s.shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes
FROM job_snapshots j
LEFT JOIN attempts s ON s.cluster_id = j.cluster_id AND s.poll_id = j.poll_id AND list_contains(j.stage_ids, s.stage_id)
WHERE j.status = 'RUNNING'
GROUP BY 1, 2, 3, 4, 5, 6
