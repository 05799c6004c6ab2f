SELECT cluster_id, poll_id, executor ->> 'id' AS executor_id, poll_ts, app_id, pos,
       coalesce((executor ->> 'isActive')::BOOLEAN, false) AS is_active,
       coalesce((executor ->> 'totalTasks')::BIGINT, 0) AS total_tasks,
       coalesce((executor ->> 'activeTasks')::BIGINT, 0) AS active_tasks,
       coalesce((executor ->> 'completedTasks')::BIGINT, 0) AS completed_tasks,
       coalesce((executor ->> 'totalInputBytes')::BIGINT, 0) AS total_input_bytes,
       coalesce((executor ->> 'totalOutputBytes')::BIGINT, 0) AS total_output_bytes,
       coalesce((executor ->> 'totalShuffleRead')::BIGINT, 0) AS total_shuffle_read,
       coalesce((executor ->> 'totalShuffleWrite')::BIGINT, 0) AS total_shuffle_write,
       coalesce((executor ->> 'memoryUsed')::BIGINT, 0) AS memory_used,
       coalesce((executor ->> 'maxMemory')::BIGINT, 0) AS max_memory
FROM (SELECT *, unnest(executors) AS executor, generate_subscripts(executors, 1)::INT - 1 AS pos FROM polls)
WHERE executor_id IS NOT NULL
QUALIFY pos = max(pos) OVER (PARTITION BY cluster_id, poll_id, executor_id)
