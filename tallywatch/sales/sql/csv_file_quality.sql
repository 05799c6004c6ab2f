WITH judged AS (
    SELECT file_name, unit_price,
           CASE WHEN product IS NULL THEN 'product' WHEN category IS NULL THEN 'category'
                WHEN region IS NULL THEN 'region' WHEN quantity > 0 THEN 'none' ELSE 'quantity' END AS fault
    FROM csv_records
)
SELECT file_name, count(fault) AS raw_count, count(*) FILTER (fault = 'product') AS no_product,
       count(*) FILTER (fault = 'category') AS no_category, count(*) FILTER (fault = 'region') AS no_region,
       count(*) FILTER (fault = 'quantity') AS bad_quantity, count(*) FILTER (fault = 'none') AS clean_count,
       count(*) FILTER (fault = 'none' AND unit_price IS NULL) AS unpriced_count
FROM (SELECT DISTINCT file_name FROM order_csv_lines)
LEFT JOIN judged USING (file_name)
GROUP BY file_name
