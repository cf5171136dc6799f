SELECT * FROM categorized_matches WHERE semantic_similarity >= 0.75 AND match_rank <= 20
