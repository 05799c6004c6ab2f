SELECT row_number() OVER (ORDER BY round(total_revenue, 2) DESC NULLS LAST, region, category)::INT AS position, *
FROM region_category_stats
QUALIFY position <= 20
