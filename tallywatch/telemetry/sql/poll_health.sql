SELECT cluster_id, make_timestamp(epoch_us(poll_ts))::DATE AS poll_date, count(*) AS polls,
       sum(copies - 1)::BIGINT AS repeated_rows, count(*) - count(pods) AS failed_pod_fetches,
       count(app_id) AS connected_polls,
       3 * count(app_id) - count(jobs) - count(stages) - count(executors) AS failed_status_fetches,
       count(*) FILTER (overtaken) AS overtaken_polls,
       floor(max(epoch_us(received_ts) - epoch_us(poll_ts)) / 1000)::BIGINT AS max_lag_ms
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM polls later
        WHERE later.cluster_id = p.cluster_id AND later.poll_id > p.poll_id AND later.received_ts < p.received_ts
    ) AS overtaken
    FROM polls p
)
GROUP BY 1, 2
