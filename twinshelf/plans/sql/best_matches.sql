SELECT left_id, left_name, right_id, right_name, round(semantic_similarity, 4) AS similarity, match_confidence
FROM matches_wide ORDER BY semantic_similarity DESC, left_id, right_id LIMIT 10
