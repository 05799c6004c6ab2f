-- Every stage attempt with either record. The completion has the last word on its name, the submission on its time.
SELECT app_id, ids[1]::INT AS stage_id, ids[2]::INT AS attempt_id,
       arg_min(body ->> '/Stage Info/Stage Name', kind) AS call_site,
       arg_max((body ->> '/Stage Info/Submission Time')::BIGINT, kind) AS queued_ms
FROM log_records
WHERE kind IN ('StageCompleted', 'StageSubmitted')
GROUP BY app_id, ids
