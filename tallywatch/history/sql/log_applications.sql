SELECT app_id, s.body ->> '/App Name' AS app_name, s.body ->> '/User' AS app_user,
       s.at_ms AS start_ms, e.at_ms AS end_ms
FROM (SELECT DISTINCT app_id FROM event_log_lines)
LEFT JOIN (SELECT * FROM log_records WHERE kind = 'ApplicationStart') s USING (app_id)
LEFT JOIN (SELECT * FROM log_records WHERE kind = 'ApplicationEnd') e USING (app_id)
