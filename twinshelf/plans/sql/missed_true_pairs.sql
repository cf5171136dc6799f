WITH scored AS (
    SELECT left_id, right_id, round(list_cosine_similarity(l.embedding, r.embedding), 9) AS semantic_similarity
    FROM confirmed_pairs
    JOIN current_vectors l ON (l.source_retailer, l.product_id) = ('LEFT', left_id)
    JOIN current_vectors r ON (r.source_retailer, r.product_id) = ('RIGHT', right_id)
), missed AS (
    SELECT *, left_id IN (SELECT product_id FROM stage_left_catalog)
              AND right_id IN (SELECT product_id FROM stage_right_catalog) AS staged
    FROM confirmed_pairs
    ANTI JOIN (FROM matches_wide WHERE match_confidence <> 'LOW') USING (left_id, right_id)
)
SELECT left_id, right_id,
       CASE WHEN NOT staged THEN 'not_staged' WHEN semantic_similarity IS NULL THEN 'no_vector' ELSE 'low_similarity'
       END AS reason,
       if(staged, semantic_similarity, NULL) AS semantic_similarity
FROM missed LEFT JOIN scored USING (left_id, right_id)
