SELECT left_id, right_id,
       coalesce(len(list_intersect(l.desc_words, r.desc_words)), 0)
           / greatest(list_unique(l.desc_words || r.desc_words), 1) AS desc_jaccard,
       levenshtein(coalesce(l.desc_bytes, ''), coalesce(r.desc_bytes, ''))::INT AS desc_levenshtein
FROM confirmed_pairs
LEFT JOIN compared_texts l ON (l.source_retailer, l.product_id) = ('LEFT', left_id)
LEFT JOIN compared_texts r ON (r.source_retailer, r.product_id) = ('RIGHT', right_id)
