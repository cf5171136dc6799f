WITH earlier AS (
    SELECT * FROM usable_vectors SEMI JOIN staged_products USING (source_retailer, product_id)
    WHERE created_at < TIMESTAMP '2024-02-01'
    QUALIFY row_number() OVER (PARTITION BY source_retailer, product_id ORDER BY created_at DESC, embedding DESC) = 1
), old_matches AS (
    SELECT l.product_id AS left_id, r.product_id AS right_id,
           round(list_cosine_similarity(l.embedding, r.embedding), 9) AS old_similarity,
           row_number() OVER (PARTITION BY left_id ORDER BY old_similarity DESC, right_id)::INT AS old_rank
    FROM earlier l JOIN earlier r ON l.source_retailer = 'LEFT' AND r.source_retailer = 'RIGHT'
    WHERE old_similarity >= 0.55
)
SELECT left_id, right_id,
       CASE WHEN old_rank IS NULL THEN 'added' WHEN match_rank IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       old_similarity, semantic_similarity AS new_similarity, old_rank, match_rank AS new_rank
FROM old_matches FULL JOIN matches_wide USING (left_id, right_id)
WHERE old_similarity IS DISTINCT FROM semantic_similarity OR old_rank IS DISTINCT FROM match_rank
