SELECT left_id, right_id, left_name, right_name, left_category AS category, semantic_similarity, match_rank
FROM categorized_matches WHERE match_confidence = 'HIGH' AND left_category = 'ELECTRONICS'
