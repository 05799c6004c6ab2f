SELECT cluster_id, poll_id, stage_id, attempt_id, 'shuffle' AS type, poll_ts, app_id, message FROM shuffle_onsets
UNION ALL
SELECT cluster_id, poll_id, stage_id, attempt_id, 'stage', poll_ts, app_id, message FROM stage_completions
