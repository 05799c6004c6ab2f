SELECT * FROM raw_orders WHERE quantity > 0
