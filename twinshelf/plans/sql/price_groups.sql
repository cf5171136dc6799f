-- Every price summary at once: a null category or position stands for all of them.
SELECT product_category, price_position, count(*) AS product_count,
       count(DISTINCT left_id) AS left_product_count, count(DISTINCT right_id) AS right_product_count,
       round(avg(semantic_similarity), 3) AS avg_similarity,
       round(avg(left_price)::DECIMAL(28, 7), 2)::DECIMAL(10, 2) AS avg_left_price,
       round(avg(right_price)::DECIMAL(28, 7), 2)::DECIMAL(10, 2) AS avg_right_price,
       round(avg(price_diff_pct)::DECIMAL(28, 7), 2)::DECIMAL(16, 2) AS avg_price_diff_pct,
       round(avg(competitiveness_score)::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS avg_competitiveness,
       min(left_price) AS min_left_price, max(left_price) AS max_left_price,
       min(right_price) AS min_right_price, max(right_price) AS max_right_price,
       count(*) FILTER (position = 'RIGHT is Cheaper') AS right_cheaper_count,
       count(*) FILTER (position = 'LEFT is Cheaper') AS left_cheaper_count,
       count(*) FILTER (position = 'Price Parity') AS price_parity_count
FROM (SELECT *, price_position AS position FROM price_intelligence)
GROUP BY CUBE (product_category, price_position)
