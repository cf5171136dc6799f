SELECT price_position, product_count, avg_left_price, avg_right_price, avg_price_diff_pct
FROM price_groups
WHERE product_category IS NULL AND price_position IS NOT NULL
