SELECT app_id, job_id, submitted_ms, completed_ms, (info ->> '/Stage ID')::INT AS stage_id,
       (info -> '/Parent IDs')::INT[] AS parent_ids
FROM (SELECT *, unnest(stage_infos) AS info FROM log_jobs)
WHERE stage_id IS NOT NULL
