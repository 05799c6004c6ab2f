SELECT row_number() OVER (ORDER BY round(total_spent, 2) DESC NULLS LAST, customer_id NULLS LAST)::INT AS position, *
FROM customer_stats
QUALIFY position <= 10
