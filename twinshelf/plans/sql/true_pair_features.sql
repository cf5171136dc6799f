SELECT * FROM all_pair_features SEMI JOIN true_pairs USING (left_id, right_id)
