SELECT left_category AS category, count(*) AS match_count, round(avg(semantic_similarity), 3) AS avg_similarity,
       count(*) FILTER (match_confidence = 'HIGH') AS high_conf,
       count(*) FILTER (match_confidence = 'MEDIUM') AS medium_conf
FROM categorized_matches
GROUP BY ALL
