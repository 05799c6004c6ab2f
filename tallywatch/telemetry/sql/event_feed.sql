WITH raised (cluster_id, poll_id, type, entity, poll_ts, action, cause, message) AS (
    SELECT cluster_id, poll_id, 'pod', name, poll_ts, action, 'change', message FROM pod_transitions
    UNION ALL
    SELECT cluster_id, poll_id, 'pod', name, poll_ts, 'destroyed', 'absence', message
    FROM pod_deletions WHERE role IN ('driver', 'executor')
    UNION ALL
    SELECT cluster_id, poll_id, 'shuffle', concat(app_id, '/', stage_id, '.', attempt_id), poll_ts,
           'triggered', 'change', message
    FROM shuffle_onsets
    UNION ALL
    SELECT cluster_id, poll_id, 'stage', concat(app_id, '/', stage_id, '.', attempt_id), poll_ts,
           'completed', 'change', message
    FROM stage_completions
    UNION ALL
    SELECT cluster_id, poll_id, 'spark', app_id, poll_ts, action, 'change', message FROM connection_changes
)
SELECT cluster_id, poll_id, type, entity, poll_ts, strftime(make_timestamp(epoch_us(poll_ts)), '%H:%M:%S') AS clock,
       action, cause, message
FROM raised
