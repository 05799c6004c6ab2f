SELECT region, category, count(order_id) AS order_count, sum(total_amount) AS total_revenue,
       avg(total_amount) AS avg_order_value, sum(quantity)::BIGINT AS total_quantity
FROM csv_clean_sales
GROUP BY region, category
