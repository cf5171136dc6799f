SELECT * FROM all_pair_features WHERE name_jaccard > 0.3 OR token_overlap >= 2
