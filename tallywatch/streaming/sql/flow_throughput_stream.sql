SELECT cluster_id, date_trunc('minute', poll_ts) AS minute_start,
       sum(if(flow = 'read', delta_bytes, 0))::BIGINT AS read_bytes,
       sum(if(flow = 'write', delta_bytes, 0))::BIGINT AS write_bytes,
       sum(if(flow = 'shuffle', delta_bytes, 0))::BIGINT AS shuffle_bytes, count(*) AS flow_count
FROM executor_flows
GROUP BY 1, 2
