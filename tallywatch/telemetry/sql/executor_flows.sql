SELECT cluster_id, poll_id, executor_id, flow, poll_ts, app_id,
       bytes - lag(bytes, 1, 0) OVER (PARTITION BY cluster_id, app_id, executor_id, flow ORDER BY poll_id)
           AS delta_bytes
FROM (
    SELECT *, unnest(['read', 'write', 'shuffle']) AS flow,
           unnest([total_input_bytes, total_output_bytes, total_shuffle_write]) AS bytes
    FROM executor_snapshots
    WHERE executor_id <> 'driver'
)
QUALIFY delta_bytes > 0
