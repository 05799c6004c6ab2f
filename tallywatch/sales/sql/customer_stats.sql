SELECT customer_id, count(order_id) AS order_count, sum(total_amount) AS total_spent,
       count(DISTINCT category) AS categories_bought
FROM clean_sales
GROUP BY customer_id
