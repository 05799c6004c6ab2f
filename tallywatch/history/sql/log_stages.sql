SELECT app_id, ids[1]::INT AS stage_id, ids[2]::INT AS attempt_id, body ->> '/Stage Info/Stage Name' AS stage_name,
       (body ->> '/Stage Info/Number of Tasks')::BIGINT AS planned_tasks,
       (body -> '/Stage Info/Parent IDs')::INT[] AS parent_ids, body ->> '/Stage Info/Failure Reason' AS failure_reason,
       (body ->> '/Stage Info/Submission Time')::BIGINT AS submitted_ms, at_ms AS completed_ms
FROM log_records
WHERE kind = 'StageCompleted'
