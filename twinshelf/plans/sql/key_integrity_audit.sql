WITH pairs AS (SELECT left_id, right_id, count(*) AS row_count FROM true_pairs GROUP BY ALL)
SELECT 'repeated_pair' AS issue, * FROM pairs WHERE row_count > 1
UNION ALL SELECT 'unknown_left_id', * FROM pairs WHERE left_id NOT IN (SELECT id FROM left_products)
UNION ALL SELECT 'unknown_right_id', * FROM pairs WHERE right_id NOT IN (SELECT id FROM right_products)
UNION ALL SELECT 'repeated_left_id', id, NULL, count(*) FROM left_products GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'repeated_right_id', NULL, id, count(*) FROM right_products GROUP BY id HAVING count(*) > 1
