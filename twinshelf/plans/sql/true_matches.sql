SELECT * EXCLUDE (left_description, right_description) FROM matches_wide SEMI JOIN true_pairs USING (left_id, right_id)
