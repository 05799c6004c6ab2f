SELECT cluster_id, poll_id, (job ->> 'jobId')::INT AS job_id, poll_ts, app_id, pos, job ->> 'status' AS status,
       coalesce((job ->> 'numTasks')::BIGINT, 0) AS num_tasks,
       coalesce((job ->> 'numCompletedTasks')::BIGINT, 0) AS num_completed_tasks,
       coalesce((job -> 'stageIds')::INT[], []) AS stage_ids
FROM (SELECT *, unnest(jobs) AS job, generate_subscripts(jobs, 1)::INT - 1 AS pos FROM polls)
WHERE job_id IS NOT NULL
QUALIFY pos = max(pos) OVER (PARTITION BY cluster_id, poll_id, job_id)
