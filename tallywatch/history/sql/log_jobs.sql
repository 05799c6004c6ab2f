SELECT app_id, ids[1]::INT AS job_id, s.at_ms AS submitted_ms, e.at_ms AS completed_ms,
       e.body ->> '/Job Result/Result' AS result,
       coalesce(list_distinct((s.body -> '/Stage IDs')::INT[]), []) AS stage_ids,
       s.body -> '$."Stage Infos"[*]' AS stage_infos
FROM (SELECT * FROM log_records WHERE kind = 'JobStart') s
LEFT JOIN (SELECT * FROM log_records WHERE kind = 'JobEnd') e USING (app_id, ids)
