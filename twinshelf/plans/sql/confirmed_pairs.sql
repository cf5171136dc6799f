SELECT DISTINCT left_id, right_id FROM true_pairs
