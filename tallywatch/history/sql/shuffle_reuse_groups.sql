WITH RECURSIVE listed AS (
    SELECT app_id, job_id, unnest(stage_ids) AS stage_id FROM log_jobs
), reachable (app_id, job_id, lower_job_id) AS (
    SELECT app_id, job_id, job_id FROM log_jobs
    UNION
    SELECT r.app_id, sharing.job_id, r.lower_job_id
    FROM reachable r
    JOIN listed ON listed.app_id = r.app_id AND listed.job_id = r.job_id
    JOIN listed sharing ON sharing.app_id = r.app_id AND sharing.stage_id = listed.stage_id
    WHERE sharing.job_id > r.lower_job_id
), members AS (
    SELECT app_id, job_id, min(lower_job_id) AS group_job_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT app_id, group_job_id, count(DISTINCT job_id) AS group_jobs, count(DISTINCT stage_id) AS group_stages
    FROM members
    LEFT JOIN listed USING (app_id, job_id)
    GROUP BY ALL
)
SELECT app_id, job_id, group_job_id, group_jobs, group_stages FROM members JOIN sizes USING (app_id, group_job_id)
