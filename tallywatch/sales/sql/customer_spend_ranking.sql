SELECT row_number() OVER by_spend AS position, customer_id, total_spent,
       sum(coalesce(total_spent, 0)) OVER by_spend / nullif(sum(total_spent) OVER (), 0) AS cumulative_share
FROM customer_stats
WINDOW by_spend AS (ORDER BY round(total_spent, 2) DESC NULLS LAST, customer_id NULLS LAST)
