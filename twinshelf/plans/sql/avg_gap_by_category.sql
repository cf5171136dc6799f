SELECT product_category, pair_count, avg_price_difference FROM metric_query_by_category
ORDER BY avg_price_difference, product_category
