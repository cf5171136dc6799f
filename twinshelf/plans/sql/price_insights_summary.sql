SELECT product_category, price_position, product_count, avg_left_price, avg_right_price, avg_price_diff_pct,
       avg_competitiveness, min_left_price, max_left_price, min_right_price, max_right_price
FROM price_groups
WHERE product_category IS NOT NULL AND price_position IS NOT NULL
