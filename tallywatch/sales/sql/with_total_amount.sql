SELECT *, quantity * unit_price AS total_amount FROM raw_orders
