SELECT *, quantity * unit_price AS total_amount FROM drop_incomplete WHERE quantity > 0
