SELECT DISTINCT *
FROM (
    SELECT app_id, job_id, unnest(parent_ids) AS parent_stage_id, stage_id
    FROM log_job_stages
    WHERE completed_ms IS NOT NULL
)
WHERE parent_stage_id IS NOT NULL
