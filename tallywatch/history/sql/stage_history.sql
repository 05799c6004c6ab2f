SELECT app_id, stage_id, attempt_id, stage_name, if(failure_reason IS NULL, 'COMPLETE', 'FAILED') AS status,
       planned_tasks, completed_ms - submitted_ms AS duration_ms, count(task_id) AS tasks,
       coalesce(sum(input_read), 0)::BIGINT AS input_bytes, coalesce(sum(output_written), 0)::BIGINT AS output_bytes,
       coalesce(sum(remote_read + local_read), 0)::BIGINT AS shuffle_read_bytes,
       coalesce(sum(shuffle_written), 0)::BIGINT AS shuffle_write_bytes
FROM log_stages
LEFT JOIN log_tasks USING (app_id, stage_id, attempt_id)
GROUP BY 1, 2, 3, 4, 5, 6, 7
