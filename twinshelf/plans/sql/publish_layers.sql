SELECT if(relation_name LIKE 'stage%', 'STAGING', 'RAW') AS layer, relation_name, record_count AS row_count
FROM layer_row_counts
UNION ALL SELECT 'ANALYTICS', 'product_embeddings', count(*) FROM staged_products
UNION ALL SELECT 'ANALYTICS', 'categorize_products', count(*) FROM categorize_products
UNION ALL SELECT 'ANALYTICS', 'matches_wide', count(*) FROM matches_wide
UNION ALL SELECT 'ANALYTICS', 'price_intelligence', count(*) FROM price_intelligence
UNION ALL SELECT 'ANALYTICS', 'price_insights_summary', count(*) FROM price_insights_summary
UNION ALL SELECT 'ANALYTICS', 'match_validation', count(*) FROM match_validation
UNION ALL SELECT 'ANALYTICS', 'model_performance', count(*) FROM model_performance
UNION ALL SELECT 'ANALYTICS', 'overall_performance', count(*) FROM overall_performance
UNION ALL SELECT 'MART', 'top_matches', count(*) FROM top_matches
UNION ALL SELECT 'MART', 'price_opportunities', count(*) FROM price_opportunities
UNION ALL SELECT 'MART', 'category_summary', count(*) FROM category_summary
