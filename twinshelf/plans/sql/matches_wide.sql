SELECT left_id, right_id, l.product_name AS left_name, r.product_name AS right_name,
       l.description AS left_description, r.description AS right_description, semantic_similarity,
       CASE WHEN semantic_similarity < 0.70 THEN 'LOW' WHEN semantic_similarity < 0.85 THEN 'MEDIUM' ELSE 'HIGH'
       END AS match_confidence,
       row_number() OVER (PARTITION BY left_id ORDER BY semantic_similarity DESC, right_id)::INT AS match_rank
FROM similar_pairs
JOIN stage_left_catalog l ON l.product_id = left_id
JOIN stage_right_catalog r ON r.product_id = right_id
