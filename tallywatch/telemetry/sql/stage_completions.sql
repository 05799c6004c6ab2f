SELECT cluster_id, poll_id, stage_id, attempt_id, poll_ts, app_id, name,
       '[OK] Stage ' || stage_id || ' completed (' || if(name = '', 'Stage ' || stage_id, name) || ')' AS message
FROM stage_steps
WHERE status = 'COMPLETE' AND earlier_status IS DISTINCT FROM 'COMPLETE'
