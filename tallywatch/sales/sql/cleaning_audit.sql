SELECT (SELECT count(*) FROM raw_orders) AS raw_count, count(*) AS clean_count,
       (SELECT count(*) FROM raw_orders) - count(*) AS removed
FROM clean_sales
