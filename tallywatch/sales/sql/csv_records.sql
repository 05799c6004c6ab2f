-- The records of the order files under the declared types.
SELECT * REPLACE (
    CASE WHEN order_id SIMILAR TO '[+-]?\d+' THEN try_cast(order_id AS BIGINT) END AS order_id,
    CASE WHEN quantity SIMILAR TO '[+-]?\d+' THEN try_cast(quantity AS INT) END AS quantity,
    CASE WHEN unit_price SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(try_cast(unit_price AS DOUBLE))
         THEN unit_price::DOUBLE END AS unit_price,
    CASE WHEN order_date SIMILAR TO '\d{4}-\d\d-\d\d' THEN try_cast(order_date AS DATE) END AS order_date
)
FROM csv_fields
