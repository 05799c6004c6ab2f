SELECT cluster_id, poll_id, poll_ts, name,
       CASE WHEN labels['app'] = 'jupyter-spark' THEN 'client' ELSE 'cluster' END AS mode
FROM pod_sightings
WHERE status = 'Running' AND (labels['app'] = 'jupyter-spark' OR labels['spark-role'] = 'driver')
QUALIFY row_number() OVER (PARTITION BY cluster_id, poll_id ORDER BY mode = 'cluster', pos) = 1
