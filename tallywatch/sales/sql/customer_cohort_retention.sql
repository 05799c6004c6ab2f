WITH bought AS (
    SELECT customer_id, total_amount,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, order_date) AS months_since, max(order_date) OVER () AS last_date
    FROM clean_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), calendar AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, last_date))) AS months_since
    FROM (SELECT cohort_month, last_date, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL)
)
SELECT cohort_month, months_since::INT AS months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, coalesce(sum(total_amount), 0) AS revenue
FROM calendar
LEFT JOIN bought USING (cohort_month, months_since)
GROUP BY 1, 2, 3
