SELECT left_id, right_id, left_name, left_price, round(semantic_similarity, 3) AS similarity, right_name
FROM matches_capped WHERE semantic_similarity >= 0.8 ORDER BY semantic_similarity DESC, left_id, right_id LIMIT 10
