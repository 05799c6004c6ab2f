WITH live AS (
    SELECT * FROM stage_snapshots
    QUALIFY row_number() OVER (PARTITION BY app_id, stage_id, attempt_id ORDER BY poll_id DESC, cluster_id DESC) = 1
)
SELECT app_id, stage_id, attempt_id, live.status AS live_status, log.status AS log_status,
       live.shuffle_write_bytes AS live_shuffle_write, log.shuffle_write_bytes AS log_shuffle_write,
       CASE WHEN log.app_id IS NULL THEN 'live_only'
            WHEN live.app_id IS NULL THEN 'log_only'
            WHEN live.status = log.status AND live.input_bytes = log.input_bytes
                AND live.output_bytes = log.output_bytes AND live.shuffle_read_bytes = log.shuffle_read_bytes
                AND live.shuffle_write_bytes = log.shuffle_write_bytes THEN 'match'
            ELSE 'differs' END AS verdict
FROM live
FULL JOIN stage_history log USING (app_id, stage_id, attempt_id)
WHERE app_id IN (SELECT app_id FROM live INTERSECT SELECT app_id FROM stage_history)
