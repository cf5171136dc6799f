SELECT product_id AS right_id, left_id, semantic_similarity,
       CASE WHEN semantic_similarity < 0.70 THEN 'LOW' WHEN semantic_similarity < 0.85 THEN 'MEDIUM'
            WHEN semantic_similarity <= 1 THEN 'HIGH'
       END AS match_confidence
FROM current_vectors LEFT JOIN similar_pairs p ON p.right_id = product_id
WHERE source_retailer = 'RIGHT'
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY semantic_similarity DESC, left_id) = 1
