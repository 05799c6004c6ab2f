-- Each poll once. A list is its JSON entries, or null if the fetch failed.
WITH documents AS (
    SELECT cluster_id, poll_id, poll_ts, received_ts, count(*) AS copies,
           try_cast(COLUMNS(['pods', 'apps', 'jobs', 'stages', 'executors']) AS JSON)
    FROM poll_docs
    GROUP BY ALL
)
SELECT cluster_id, poll_id, poll_ts, received_ts, copies,
       CASE WHEN json_type(apps) = 'ARRAY' THEN apps ->> '$[0].id' END AS app_id,
       CASE WHEN json_type(pods) = 'OBJECT' THEN pods -> '$.items[*]' END AS pods,
       CASE WHEN app_id IS NOT NULL AND json_type(jobs) = 'ARRAY' THEN jobs -> '$[*]' END AS jobs,
       CASE WHEN app_id IS NOT NULL AND json_type(stages) = 'ARRAY' THEN stages -> '$[*]' END AS stages,
       CASE WHEN app_id IS NOT NULL AND json_type(executors) = 'ARRAY' THEN executors -> '$[*]' END AS executors
FROM documents
