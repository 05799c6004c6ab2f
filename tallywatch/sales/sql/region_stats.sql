SELECT * EXCLUDE (total_quantity) FROM region_category_stats
