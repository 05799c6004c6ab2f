WITH columns_by_file AS (
    SELECT file_name, unnest([
        'order_id', 'customer_id', 'product', 'category', 'quantity', 'unit_price', 'order_date', 'region'
    ]) AS column_name
    FROM (SELECT DISTINCT file_name FROM order_csv_lines)
), cells AS (
    SELECT * FROM csv_fields UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
), files AS (
    SELECT file_name, column_name, count(cell) AS value_count, count(cells.file_name) - count(cell) AS null_count,
           bool_and(cell SIMILAR TO '[+-]?\d+' AND try_cast(cell AS BIGINT) IS NOT NULL)
               FILTER (cell IS NOT NULL) AS whole,
           bool_and(cell SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
                    AND isfinite(try_cast(cell AS DOUBLE)) IS TRUE)
               FILTER (cell IS NOT NULL) AS numbers,
           bool_and(cell SIMILAR TO '\d{4}-\d\d-\d\d' AND try_cast(cell AS DATE) IS NOT NULL)
               FILTER (cell IS NOT NULL) AS dates
    FROM columns_by_file
    LEFT JOIN cells USING (file_name, column_name)
    GROUP BY file_name, column_name
)
SELECT file_name, column_name,
       CASE WHEN whole THEN 'integer' WHEN numbers THEN 'double' WHEN dates THEN 'date' ELSE 'string' END AS file_type,
       CASE WHEN bool_and(whole) OVER folder THEN 'integer'
            WHEN bool_and(numbers) OVER folder THEN 'double'
            WHEN bool_and(dates) OVER folder THEN 'date'
            ELSE 'string' END AS folder_type,
       value_count, null_count
FROM files
WINDOW folder AS (PARTITION BY column_name)
