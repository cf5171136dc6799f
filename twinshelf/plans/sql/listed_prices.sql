SELECT left_id, right_id, left_name, right_name, product_category, left_price, right_price, price_difference,
       price_diff_pct, price_position
FROM price_intelligence
