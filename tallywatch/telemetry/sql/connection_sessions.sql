SELECT cluster_id, min(poll_id) AS first_poll_id, app_id, arg_min(poll_ts, poll_id) AS start_ts,
       arg_max(poll_ts, poll_id) AS end_ts, count(*) AS polls, arg_max(followed_by, poll_id) AS ended_by
FROM (
    SELECT cluster_id, poll_id, poll_ts, app_id,
           row_number() OVER in_order - row_number() OVER (PARTITION BY cluster_id, app_id ORDER BY poll_id) AS run,
           lead(if(app_id IS NULL, 'disconnect', 'switch'), 1, 'open') OVER in_order AS followed_by
    FROM polls
    WINDOW in_order AS (PARTITION BY cluster_id ORDER BY poll_id)
)
WHERE app_id IS NOT NULL
GROUP BY cluster_id, app_id, run
