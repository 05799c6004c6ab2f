SELECT region, category, count(*) AS clean_rows, count(*) FILTER (copy_no > 1) AS surplus_rows,
       coalesce(sum(total_amount) FILTER (copy_no > 1), 0) AS surplus_revenue,
       coalesce(sum(total_amount) FILTER (copy_no = 1), 0) AS distinct_revenue
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, customer_id, product, category, quantity, unit_price, order_date, region
    ) AS copy_no
    FROM clean_sales
)
GROUP BY region, category
