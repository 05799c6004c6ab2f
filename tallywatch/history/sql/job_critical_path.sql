WITH RECURSIVE weights AS (
    SELECT j.app_id, j.job_id, j.stage_id, sum(greatest(s.completed_ms - s.submitted_ms, 0)) AS weight
    FROM (SELECT DISTINCT * EXCLUDE (parent_ids) FROM log_job_stages) j
    LEFT JOIN log_stages s ON s.app_id = j.app_id AND s.stage_id = j.stage_id
        AND s.submitted_ms BETWEEN j.submitted_ms AND j.completed_ms
    GROUP BY ALL
), paths (app_id, job_id, stage_id, weight) AS (
    SELECT * FROM weights
    UNION
    SELECT w.app_id, w.job_id, w.stage_id, p.weight + w.weight
    FROM paths p
    JOIN job_dag_edges e ON e.app_id = p.app_id AND e.job_id = p.job_id AND e.parent_stage_id = p.stage_id
    JOIN weights w ON w.app_id = e.app_id AND w.job_id = e.job_id AND w.stage_id = e.stage_id
    WHERE e.parent_stage_id < e.stage_id
)
SELECT app_id, job_id, completed_ms - submitted_ms AS job_ms, coalesce(total, 0)::BIGINT AS stage_ms,
       coalesce(heaviest, 0)::BIGINT AS critical_ms
FROM log_jobs
LEFT JOIN (SELECT app_id, job_id, sum(weight) AS total FROM weights GROUP BY ALL) USING (app_id, job_id)
LEFT JOIN (SELECT app_id, job_id, max(weight) AS heaviest FROM paths GROUP BY ALL) USING (app_id, job_id)
WHERE completed_ms IS NOT NULL
