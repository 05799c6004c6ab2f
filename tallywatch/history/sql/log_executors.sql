SELECT app_id, ids[1] AS executor_id, (a.body ->> '/Executor Info/Total Cores')::INT AS cores, a.at_ms AS added_ms,
       r.at_ms AS removed_ms, r.body ->> '/Removed Reason' AS removed_reason
FROM (SELECT * FROM log_records WHERE kind = 'ExecutorAdded') a
FULL JOIN (SELECT * FROM log_records WHERE kind = 'ExecutorRemoved') r USING (app_id, ids)
