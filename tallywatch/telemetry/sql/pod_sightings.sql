-- Everything that is read from a pod, per good fetch.
WITH listed AS (
    SELECT * EXCLUDE (pods), unnest(pods) AS pod, generate_subscripts(pods, 1)::INT - 1 AS pos FROM pod_fetches
), fields AS (
    SELECT * EXCLUDE (pod), coalesce(pod ->> '$.metadata.name', 'unknown') AS name,
           coalesce(pod ->> '$.status.phase', 'Unknown') AS status,
           coalesce(pod ->> '$.metadata.creationTimestamp', '') AS created,
           (pod -> '$.metadata.labels')::MAP(VARCHAR, VARCHAR) AS labels,
           coalesce(pod -> '$.status.containerStatuses[*]', []) AS container_list
    FROM listed
)
SELECT * EXCLUDE (container_list),
       CASE WHEN labels['spark-role'] IS NOT NULL THEN labels['spark-role']
            WHEN labels['app'] = 'minio' THEN 'minio'
            WHEN labels['app'] = 'spark-history' THEN 'history'
            WHEN labels['app'] = 'jupyter-spark' THEN 'jupyter'
            WHEN starts_with(name, 'spark-operator') THEN 'operator'
            ELSE 'unknown' END AS role,
       len(container_list)::INT AS containers,
       len([c FOR c IN container_list IF (c ->> 'ready') = 'true'])::INT AS ready_containers,
       containers > 0 AND ready_containers = containers AS ready
FROM fields
QUALIFY pos = max(pos) OVER (PARTITION BY cluster_id, poll_id, name)
