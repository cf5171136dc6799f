SELECT count(*) AS total_matches, round(avg(s), 3) AS avg_similarity, count(DISTINCT left_id) AS unique_products,
       min(s) AS min_similarity, max(s) AS max_similarity
FROM (SELECT left_id, semantic_similarity AS s FROM matches_capped)
