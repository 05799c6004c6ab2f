SELECT cluster_id, poll_id, name, poll_ts, role, action, 'change' AS cause, message FROM pod_transitions
UNION ALL
SELECT cluster_id, poll_id, name, poll_ts, role, 'destroyed', 'absence', message
FROM pod_deletions WHERE role IN ('driver', 'executor')
