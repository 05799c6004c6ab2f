SELECT cluster_id, poll_id, poll_ts, pods IS NOT NULL AS pods_ok, app_id IS NOT NULL AS connected, app_id,
       jobs IS NOT NULL AS jobs_ok, stages IS NOT NULL AS stages_ok, executors IS NOT NULL AS executors_ok,
       coalesce(p.n, 0) AS pod_rows, coalesce(j.n, 0) AS job_rows,
       coalesce(s.n, 0) AS stage_rows, coalesce(e.n, 0) AS executor_rows
FROM polls
LEFT JOIN (SELECT cluster_id, poll_id, count(*) AS n FROM pod_sightings GROUP BY ALL) p USING (cluster_id, poll_id)
LEFT JOIN (SELECT cluster_id, poll_id, count(*) AS n FROM job_snapshots GROUP BY ALL) j USING (cluster_id, poll_id)
LEFT JOIN (SELECT cluster_id, poll_id, count(*) AS n FROM stage_snapshots GROUP BY ALL) s USING (cluster_id, poll_id)
LEFT JOIN (SELECT cluster_id, poll_id, count(*) AS n FROM executor_snapshots GROUP BY ALL) e USING (cluster_id, poll_id)
