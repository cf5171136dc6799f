SELECT product_id AS left_id, right_id, name_jaccard, name_levenshtein,
       count(right_id) OVER (PARTITION BY product_id) AS candidate_count
FROM stage_left_catalog LEFT JOIN all_pair_features f ON f.left_id = product_id AND name_jaccard > 0.3
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY name_jaccard DESC, name_levenshtein, right_id) = 1
