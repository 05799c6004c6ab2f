SELECT * FROM raw_orders WHERE product IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL
