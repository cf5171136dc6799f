SELECT l.product_id AS left_id, r.product_id AS right_id,
       round(list_cosine_similarity(l.embedding, r.embedding), 9) AS semantic_similarity
FROM current_vectors l JOIN current_vectors r ON l.source_retailer = 'LEFT' AND r.source_retailer = 'RIGHT'
WHERE semantic_similarity >= 0.55
