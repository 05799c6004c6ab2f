WITH numbers AS (
    SELECT * REPLACE (
        CASE WHEN quantity SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?'
             THEN quantity::DOUBLE END AS quantity,
        CASE WHEN unit_price SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?'
             THEN unit_price::DOUBLE END AS unit_price
    )
    FROM csv_fields
)
SELECT region, category, count(order_id) AS order_count, sum(quantity * unit_price) AS total_revenue,
       avg(quantity * unit_price) AS avg_order_value
FROM numbers
WHERE product IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL AND quantity > 0
GROUP BY region, category
