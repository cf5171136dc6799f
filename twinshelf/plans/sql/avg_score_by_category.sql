SELECT product_category, pair_count, avg_competitiveness_score FROM metric_query_by_category
ORDER BY avg_competitiveness_score DESC NULLS LAST, product_category
