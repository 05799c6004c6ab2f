WITH attempts AS (
    SELECT * FROM stage_history JOIN log_stages USING (app_id, stage_id, attempt_id)
)
SELECT j.app_id, job_id, epoch_ms(j.submitted_ms) AT TIME ZONE 'UTC' AS submitted_ts,
       CASE WHEN j.completed_ms IS NULL THEN 'RUNNING'
            WHEN result = 'JobSucceeded' THEN 'SUCCEEDED' ELSE 'FAILED' END AS status,
       j.completed_ms - j.submitted_ms AS duration_ms, len(stage_ids) AS stages_listed,
       count(DISTINCT stage_id) AS stages_run, stages_listed - stages_run AS stages_not_run,
       coalesce(sum(tasks), 0)::BIGINT AS tasks, coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes
FROM log_jobs j
LEFT JOIN attempts a ON a.app_id = j.app_id AND list_contains(stage_ids, stage_id)
    AND a.submitted_ms >= j.submitted_ms AND (j.completed_ms IS NULL OR a.submitted_ms <= j.completed_ms)
GROUP BY 1, 2, 3, 4, 5, 6
