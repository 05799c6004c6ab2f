-- The eight text fields of every record in the order files.
SELECT file_name, f[1] AS order_id, f[2] AS customer_id, f[3] AS product, f[4] AS category,
       f[5] AS quantity, f[6] AS unit_price, f[7] AS order_date, f[8] AS region
FROM (
    SELECT file_name, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '\"', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"\\]|\\.)*"|[^,]*)', 1)
    ] AS f
    FROM order_csv_lines
    WHERE line_no <> 1 AND trim(line, ' ') <> ''
)
