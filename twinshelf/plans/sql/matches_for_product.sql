SELECT * EXCLUDE (left_description, right_description) FROM matches_wide WHERE left_id = 123 ORDER BY match_rank
