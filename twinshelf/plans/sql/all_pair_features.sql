SELECT l.product_id AS left_id, r.product_id AS right_id,
       len(list_intersect(l.name_words, r.name_words)) / greatest(list_unique(l.name_words || r.name_words), 1)
           AS name_jaccard,
       len(list_intersect(l.desc_words, r.desc_words)) / greatest(list_unique(l.desc_words || r.desc_words), 1)
           AS desc_jaccard,
       levenshtein(l.name_bytes, r.name_bytes)::INT AS name_levenshtein,
       len(list_intersect(l.name_tokens, r.name_tokens))::INT AS token_overlap,
       abs(l.price - r.price) AS price_diff_abs,
       200 * price_diff_abs / nullif(l.price + r.price, 0) AS price_diff_sym_pct
FROM compared_texts l JOIN compared_texts r ON l.source_retailer = 'LEFT' AND r.source_retailer = 'RIGHT'
