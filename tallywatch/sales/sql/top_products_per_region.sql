SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY round(revenue, 2) DESC NULLS LAST, product)::INT AS position,
       product, revenue, total_quantity
FROM (
    SELECT region, product, sum(total_amount) AS revenue, sum(quantity)::BIGINT AS total_quantity
    FROM clean_sales
    GROUP BY region, product
)
QUALIFY position <= 10
