SELECT cluster_id, poll_id, poll_ts, coalesce(current_app, earlier_app) AS app_id,
       if(current_app IS NULL, 'disconnected', 'connected') AS action,
       if(current_app IS NULL, '[DISCONNECT] Spark Driver disconnected',
          '[OK] Connected to Spark Driver API') AS message
FROM (
    SELECT cluster_id, poll_id, poll_ts, app_id AS current_app,
           lag(app_id) OVER (PARTITION BY cluster_id ORDER BY poll_id) AS earlier_app
    FROM polls
)
WHERE (current_app IS NULL) <> (earlier_app IS NULL)
