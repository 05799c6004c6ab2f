WITH moved AS (
    SELECT app_id, stage_id, sum(shuffle_written) AS written, sum(remote_read) AS far, sum(local_read) AS near
    FROM log_tasks WHERE reason = 'Success' GROUP BY ALL
), fed AS (
    SELECT e.app_id, e.stage_id, count(*) AS parents, coalesce(sum(written), 0)::BIGINT AS written_bytes
    FROM (SELECT DISTINCT app_id, stage_id, unnest(parent_ids) AS parent_id FROM log_stages) e
    LEFT JOIN moved ON moved.app_id = e.app_id AND moved.stage_id = parent_id
    WHERE parent_id IS NOT NULL
    GROUP BY ALL
)
SELECT fed.*, coalesce(far, 0)::BIGINT AS remote_bytes, coalesce(near, 0)::BIGINT AS local_bytes,
       far / nullif(far + near, 0) AS remote_share
FROM fed
LEFT JOIN moved USING (app_id, stage_id)
