SELECT cluster_id, poll_id, (stage ->> 'stageId')::INT AS stage_id,
       coalesce((stage ->> 'attemptId')::INT, 0) AS attempt_id, poll_ts, app_id, pos,
       coalesce(stage ->> 'name', '') AS name, stage ->> 'status' AS status,
       coalesce((stage ->> 'numTasks')::BIGINT, 0) AS num_tasks,
       coalesce((stage ->> 'numCompleteTasks')::BIGINT, 0) AS num_complete_tasks,
       coalesce((stage ->> 'inputBytes')::BIGINT, 0) AS input_bytes,
       coalesce((stage ->> 'outputBytes')::BIGINT, 0) AS output_bytes,
       coalesce((stage ->> 'shuffleReadBytes')::BIGINT, 0) AS shuffle_read_bytes,
       coalesce((stage ->> 'shuffleWriteBytes')::BIGINT, 0) AS shuffle_write_bytes
FROM (SELECT *, unnest(stages) AS stage, generate_subscripts(stages, 1)::INT - 1 AS pos FROM polls)
WHERE stage_id IS NOT NULL
QUALIFY pos = max(pos) OVER (PARTITION BY cluster_id, poll_id, stage_id, attempt_id)
