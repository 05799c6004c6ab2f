SELECT cluster_id,
       row_number() OVER (PARTITION BY cluster_id ORDER BY poll_id DESC, type DESC, entity DESC)::INT AS position,
       * EXCLUDE (cluster_id)
FROM event_feed
QUALIFY position <= 50
