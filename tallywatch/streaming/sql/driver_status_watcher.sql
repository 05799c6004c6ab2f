WITH newest AS (
    SELECT cluster_id, max(poll_id) AS last_poll_id, arg_max(app_id IS NOT NULL, poll_id) AS connected,
           arg_max(app_id, poll_id) FILTER (app_id IS NOT NULL) AS app_id,
           max(poll_id) FILTER (jobs IS NOT NULL) AS jobs_poll, max(poll_id) FILTER (stages IS NOT NULL) AS stages_poll,
           max(poll_id) FILTER (executors IS NOT NULL) AS executors_poll
    FROM polls
    GROUP BY cluster_id
), j AS (
    SELECT cluster_id, app_id, poll_id AS jobs_poll, count(*) AS n FROM job_snapshots GROUP BY ALL
), s AS (
    SELECT cluster_id, app_id, poll_id AS stages_poll, count(*) AS n, count(*) FILTER (status = 'COMPLETE') AS complete
    FROM stage_snapshots GROUP BY ALL
), e AS (
    SELECT cluster_id, app_id, poll_id AS executors_poll, count(*) AS n, sum(total_shuffle_write)::BIGINT AS written
    FROM executor_snapshots GROUP BY ALL
)
SELECT cluster_id, last_poll_id, connected, app_id, coalesce(j.n, 0) AS job_count, coalesce(s.n, 0) AS stage_count,
       coalesce(e.n, 0) AS executor_count, coalesce(complete, 0) AS complete_stages,
       coalesce(written, 0) AS shuffle_write_bytes
FROM newest
LEFT JOIN j USING (cluster_id, app_id, jobs_poll)
LEFT JOIN s USING (cluster_id, app_id, stages_poll)
LEFT JOIN e USING (cluster_id, app_id, executors_poll)
