WITH daily AS (
    SELECT region, category, order_date, order_date - DATE '1970-01-01' AS day_no, sum(total_amount) AS revenue
    FROM clean_sales
    WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT region, category, count(*) AS days, max(order_date) AS last_date, regr_slope(revenue, day_no) AS slope_per_day,
       regr_intercept(revenue, day_no) + regr_slope(revenue, day_no) * (max(day_no) + 30) AS projected_revenue
FROM daily
GROUP BY region, category
HAVING count(*) >= 30
