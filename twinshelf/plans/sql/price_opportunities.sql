SELECT p.*, semantic_similarity, match_confidence
FROM listed_prices p JOIN matches_wide USING (left_id, right_id)
WHERE right_price < left_price AND abs(price_diff_pct) > 10
ORDER BY price_difference, left_id, right_id
