WITH labelled AS (
    SELECT cluster_id, labels['spark-app-selector'] AS app_id, name, role, status, poll_id, pos, poll_ts
    FROM pod_sightings
    WHERE labels['spark-app-selector'] IS NOT NULL
), until_finish AS (
    SELECT *, status IN ('Succeeded', 'Failed') AS finishes
    FROM labelled
    WHERE role = 'driver'
    QUALIFY count(*) FILTER (finishes) OVER (PARTITION BY cluster_id, app_id ORDER BY poll_id, pos) = finishes::INT
), runs AS (
    SELECT cluster_id, app_id, arg_min(poll_ts, poll_id) AS first_seen_ts,
           max(poll_ts) FILTER (finishes) AS finished_ts,
           max(status) FILTER (finishes) AS ending, max(poll_id) AS last_poll_id, max(poll_ts) AS latest_ts
    FROM until_finish
    GROUP BY cluster_id, app_id
)
SELECT cluster_id, app_id, first_seen_ts, finished_ts,
       CASE WHEN completed THEN 'complete' WHEN NOT completed THEN 'incomplete' ELSE 'missing' END AS log_state,
       (SELECT count(*) FROM job_history j WHERE j.app_id = runs.app_id AND j.status = 'FAILED') AS failed_jobs,
       CASE WHEN ending = 'Succeeded' THEN 'succeeded'
            WHEN ending = 'Failed' THEN if(log_state = 'incomplete', 'crashed', 'failed')
            WHEN last_poll_id = (SELECT max(poll_id) FROM pod_fetches f WHERE f.cluster_id = runs.cluster_id)
                THEN 'open'
            ELSE 'vanished' END AS outcome,
       latest_ts > first_seen_ts + INTERVAL 600 SECOND AS overdue,
       (SELECT count(DISTINCT name) FROM labelled e
        WHERE e.cluster_id = runs.cluster_id AND e.app_id = runs.app_id AND role = 'executor'
            AND ending IS NOT NULL AND poll_id > last_poll_id) AS leftover_executors
FROM runs
LEFT JOIN history_load USING (app_id)
