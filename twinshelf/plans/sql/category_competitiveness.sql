SELECT product_category, total_matches AS product_count, avg_left_price, avg_right_price, avg_price_diff_pct,
       right_cheaper_count, left_cheaper_count
FROM category_summary
