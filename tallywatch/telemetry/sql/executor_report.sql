SELECT p.cluster_id, p.poll_id, p.name, p.status, p.labels['spark-exec-id'] AS executor_id,
       total_tasks, completed_tasks, CASE WHEN total_tasks > 0 THEN completed_tasks / total_tasks END AS progress,
       total_input_bytes, total_output_bytes, total_shuffle_read, total_shuffle_write,
       used.shown || ' / ' || allowed.shown AS memory,
       CASE WHEN p.status = 'removing' THEN 'shutting down...'
            WHEN e.executor_id IS NOT NULL THEN active_tasks || ' active'
            WHEN p.status IN ('Pending', 'ContainerCreating') THEN 'starting...'
            ELSE 'idle' END AS activity,
       coalesce(p.status = 'Running' AND active_tasks > 0, false) AS busy
FROM pod_table p
LEFT JOIN executor_snapshots e ON e.cluster_id = p.cluster_id AND e.poll_id = p.poll_id
    AND e.app_id = p.labels['spark-app-selector'] AND e.executor_id = p.labels['spark-exec-id']
LEFT JOIN byte_texts used ON used.bytes = memory_used
LEFT JOIN byte_texts allowed ON allowed.bytes = max_memory
WHERE p.role = 'executor' AND p.status <> 'Succeeded'
