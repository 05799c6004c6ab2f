-- Each stage sighting beside what the application's previous good stages fetch said of that attempt.
WITH fetches AS (
    SELECT cluster_id, poll_id, lag(poll_id) OVER (PARTITION BY cluster_id, app_id ORDER BY poll_id) AS earlier_poll_id
    FROM polls
    WHERE stages IS NOT NULL
)
SELECT s.*, earlier.status AS earlier_status, earlier.shuffle_write_bytes AS earlier_shuffle_write_bytes
FROM stage_snapshots s
JOIN fetches f ON f.cluster_id = s.cluster_id AND f.poll_id = s.poll_id
LEFT JOIN stage_snapshots earlier ON earlier.cluster_id = s.cluster_id AND earlier.poll_id = f.earlier_poll_id
    AND earlier.stage_id = s.stage_id AND earlier.attempt_id = s.attempt_id
