SELECT left_id, right_id, left_name, right_name, semantic_similarity, match_confidence, match_rank,
       left_price, right_price, l.category AS left_category, r.category AS right_category,
       price_difference, price_diff_pct, price_position, competitiveness_score,
       coalesce(l.category, r.category, 'Uncategorized') AS product_category
FROM priced_matches
JOIN categorize_products l ON (l.source_retailer, l.product_id) = ('LEFT', left_id)
JOIN categorize_products r ON (r.source_retailer, r.product_id) = ('RIGHT', right_id)
