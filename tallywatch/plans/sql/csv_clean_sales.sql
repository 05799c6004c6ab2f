-- The clean table that the sales job publishes.
SELECT *, quantity * unit_price AS total_amount
FROM csv_scan_typed
WHERE product IS NOT NULL AND category IS NOT NULL AND region IS NOT NULL AND quantity > 0
