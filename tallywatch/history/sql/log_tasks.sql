SELECT app_id, ids[1]::BIGINT AS task_id, (body ->> '/Stage ID')::INT AS stage_id,
       (body ->> '/Stage Attempt ID')::INT AS attempt_id, (body ->> '/Task Info/Index')::BIGINT AS task_index,
       (body ->> '/Task Info/Attempt')::BIGINT AS task_attempt, body ->> '/Task Info/Executor ID' AS executor_id,
       body ->> '/Task Info/Host' AS host,
       (body ->> '/Task Info/Launch Time')::BIGINT AS launch_ms, at_ms AS finish_ms, at_ms - launch_ms AS duration_ms,
       body ->> '/Task End Reason/Reason' AS reason, body ->> '/Task End Reason/Class Name' AS error_class,
       coalesce((metrics ->> '/Executor Run Time')::BIGINT, 0) AS ran_ms,
       coalesce((metrics ->> '/Executor CPU Time')::BIGINT, 0) AS cpu_ns,
       coalesce((metrics ->> '/JVM GC Time')::BIGINT, 0) AS gc_ms,
       coalesce((metrics ->> '/Disk Bytes Spilled')::BIGINT, 0) AS spilled,
       coalesce((metrics ->> '/Input Metrics/Bytes Read')::BIGINT, 0) AS input_read,
       coalesce((metrics ->> '/Output Metrics/Bytes Written')::BIGINT, 0) AS output_written,
       coalesce((metrics ->> '/Shuffle Read Metrics/Remote Bytes Read')::BIGINT, 0) AS remote_read,
       coalesce((metrics ->> '/Shuffle Read Metrics/Local Bytes Read')::BIGINT, 0) AS local_read,
       coalesce((metrics ->> '/Shuffle Write Metrics/Shuffle Bytes Written')::BIGINT, 0) AS shuffle_written
FROM (SELECT *, body -> '/Task Metrics' AS metrics FROM log_records WHERE kind = 'TaskEnd')
