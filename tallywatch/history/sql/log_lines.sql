-- Each log line once, with its JSON, its kind, the ids that identify its record, and whether it is intact.
WITH parsed AS (
    SELECT DISTINCT app_id, file_no, line_no, line, try_cast(line AS JSON) AS body FROM event_log_lines
), named AS (
    SELECT *, body ->> '$.Event' AS event, regexp_extract(event, '^SparkListener(.*)', 1) AS kind FROM parsed
), keyed AS (
    SELECT *,
           CASE WHEN kind IN ('ExecutorAdded', 'ExecutorRemoved') THEN body ->> ['/Executor ID']
                WHEN kind IN ('JobStart', 'JobEnd') THEN body ->> ['/Job ID']
                WHEN kind IN ('StageSubmitted', 'StageCompleted')
                    THEN body ->> ['/Stage Info/Stage ID', '/Stage Info/Stage Attempt ID']
                WHEN kind = 'TaskEnd' THEN body ->> ['/Task Info/Task ID']
                ELSE [] END AS ids,
           CASE WHEN kind IN ('ApplicationStart', 'ApplicationEnd', 'ExecutorAdded', 'ExecutorRemoved')
                    THEN body ->> ['/Timestamp']
                WHEN kind = 'JobStart' THEN body ->> ['/Submission Time']
                WHEN kind = 'JobEnd' THEN body ->> ['/Completion Time']
                WHEN kind = 'StageSubmitted' THEN body ->> ['/Stage Info/Submission Time']
                WHEN kind = 'StageCompleted'
                    THEN body ->> ['/Stage Info/Completion Time', '/Stage Info/Submission Time']
                WHEN kind = 'TaskEnd' THEN body ->> [
                    '/Task Info/Finish Time', '/Task Info/Launch Time',
                    '/Stage ID', '/Stage Attempt ID', '/Task End Reason/Reason'
                ]
                ELSE [] END AS needed
    FROM named
)
SELECT * EXCLUDE (needed), needed[1]::BIGINT AS at_ms,
       event IS NOT NULL AND list_count(ids || needed) = len(ids || needed) AS intact
FROM keyed
