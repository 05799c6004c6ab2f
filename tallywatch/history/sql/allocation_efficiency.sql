WITH modes AS (
    SELECT app_id, body ->> '/Spark Properties/spark.dynamicAllocation.enabled' AS setting
    FROM log_records WHERE kind = 'EnvironmentUpdate'
), worked AS (
    SELECT app_id, executor_id, sum(duration_ms) AS used_ms FROM log_tasks WHERE duration_ms > 0 GROUP BY ALL
)
SELECT app_user, app_name, lower(setting) IS NOT DISTINCT FROM 'true' AS dynamic_allocation,
       count(DISTINCT app_id) AS runs, count(*) AS executors,
       sum(greatest(cores * (coalesce(removed_ms, end_ms) - added_ms), 0)) / 3600000 AS held_core_hours,
       coalesce(sum(used_ms), 0) / 3600000 AS used_core_hours,
       used_core_hours / nullif(held_core_hours, 0) AS utilisation
FROM log_executors
JOIN log_applications USING (app_id)
LEFT JOIN modes USING (app_id)
LEFT JOIN worked USING (app_id, executor_id)
WHERE added_ms IS NOT NULL AND end_ms IS NOT NULL
GROUP BY 1, 2, 3
