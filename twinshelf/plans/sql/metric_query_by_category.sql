SELECT product_category, count(*) AS pair_count, avg(left_price) AS avg_left_price,
       avg(right_price) AS avg_right_price, avg(price_difference) AS avg_price_difference,
       avg(price_diff_pct) AS avg_price_diff_pct, avg(competitiveness_score) AS avg_competitiveness_score,
       avg(semantic_similarity) AS avg_semantic_similarity
FROM price_intelligence
GROUP BY ALL
