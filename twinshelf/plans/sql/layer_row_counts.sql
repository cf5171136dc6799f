SELECT 'left_products' AS relation_name, count(*) AS record_count FROM left_products
UNION ALL SELECT 'right_products', count(*) FROM right_products
UNION ALL SELECT 'true_pairs', count(*) FROM true_pairs
UNION ALL SELECT 'stage_left_catalog', count(*) FROM stage_left_catalog
UNION ALL SELECT 'stage_right_catalog', count(*) FROM stage_right_catalog
