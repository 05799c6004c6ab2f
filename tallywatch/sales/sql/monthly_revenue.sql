WITH months AS (
    SELECT region, date_trunc('month', order_date)::DATE AS month_start, count(order_id) AS order_count,
           coalesce(sum(total_amount), 0) AS revenue
    FROM clean_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, earlier.revenue AS previous_revenue,
       sum(m.revenue) OVER (PARTITION BY m.region, year(m.month_start) ORDER BY m.month_start) AS year_to_date
FROM months m
LEFT JOIN months earlier ON earlier.region = m.region AND earlier.month_start = m.month_start - INTERVAL 1 MONTH
