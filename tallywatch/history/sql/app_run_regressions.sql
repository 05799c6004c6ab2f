SELECT *, coalesce(duration_ms > 1.5 * baseline_ms, false) AS regressed
FROM (
    SELECT app_id, app_name, epoch_ms(start_ms) AT TIME ZONE 'UTC' AS start_ts, end_ms - start_ms AS duration_ms,
           count(*) OVER earlier::INT AS earlier_runs, median(end_ms - start_ms) OVER earlier AS baseline_ms
    FROM log_applications
    WHERE app_name IS NOT NULL AND end_ms IS NOT NULL
    WINDOW earlier AS (PARTITION BY app_name ORDER BY start_ms, app_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
