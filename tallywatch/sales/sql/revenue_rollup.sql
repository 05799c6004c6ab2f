SELECT CASE WHEN region IS NULL THEN 'total' WHEN category IS NULL THEN 'region' ELSE 'category' END AS level,
       region, category, count(order_id) AS order_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_id) AS customers, sum(total_amount) AS total_revenue,
       sum(total_amount) / (SELECT nullif(sum(total_amount), 0) FROM clean_sales) AS revenue_share
FROM clean_sales
GROUP BY ROLLUP (region, category)
HAVING count(*) > 0
