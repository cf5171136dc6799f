SELECT left_id, right_id, semantic_similarity, name_jaccard AS text_score,
       if(l.price_numeric > 0 AND r.price_numeric > 0, greatest(1 - price_diff_sym_pct / 100, 0), 0) AS price_score,
       token_overlap / least(len(l.name_tokens), len(r.name_tokens)) AS token_score,
       0.70 * semantic_similarity + 0.15 * text_score + 0.10 * price_score + 0.05 * token_score AS ensemble_score,
       CASE WHEN ensemble_score < 0.55 THEN 'VERY_LOW' WHEN ensemble_score < 0.70 THEN 'LOW'
            WHEN ensemble_score < 0.85 THEN 'MEDIUM' ELSE 'HIGH'
       END AS ensemble_confidence
FROM matches_wide
JOIN all_pair_features USING (left_id, right_id)
JOIN stage_left_catalog l ON l.product_id = left_id
JOIN stage_right_catalog r ON r.product_id = right_id
