SELECT app_id, event, CASE WHEN kind LIKE 'Job%' THEN ids[1]::INT END AS job_id,
       (CASE kind WHEN 'StageCompleted' THEN ids[1] WHEN 'TaskEnd' THEN body ->> '/Stage ID' END)::INT AS stage_id,
       (CASE kind WHEN 'StageCompleted' THEN ids[2]
                  WHEN 'TaskEnd' THEN body ->> '/Stage Attempt ID' END)::INT AS attempt_id,
       CASE kind WHEN 'TaskEnd' THEN ids[1]::BIGINT END AS task_id,
       CASE kind WHEN 'TaskEnd' THEN body ->> '/Task Info/Executor ID' END AS executor_id,
       epoch_ms(at_ms) AT TIME ZONE 'UTC' AS event_ts,
       CASE kind WHEN 'JobEnd' THEN body ->> '/Job Result/Result'
                 WHEN 'StageCompleted' THEN body ->> '/Stage Info/Failure Reason'
                 WHEN 'TaskEnd' THEN body ->> '/Task End Reason/Reason' END AS outcome
FROM (SELECT DISTINCT ON (app_id, line) * FROM log_lines)
WHERE intact AND kind IN ('JobStart', 'JobEnd', 'StageCompleted', 'TaskEnd')
