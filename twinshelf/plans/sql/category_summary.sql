SELECT product_category, left_product_count, right_product_count, product_count AS total_matches, avg_similarity,
       avg_left_price, avg_right_price, avg_price_diff_pct, right_cheaper_count, left_cheaper_count, price_parity_count
FROM price_groups
WHERE product_category IS NOT NULL AND price_position IS NULL
