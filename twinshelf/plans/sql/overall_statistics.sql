SELECT (SELECT count(*) FROM left_products) AS total_left_products,
       (SELECT count(*) FROM right_products) AS total_right_products,
       count(*) AS total_matches, count(*) FILTER (match_confidence = 'HIGH') AS high_conf_matches,
       round(avg(semantic_similarity), 4) AS avg_similarity,
       count(price_difference) FILTER (match_confidence <> 'LOW') AS products_with_price
FROM priced_matches
