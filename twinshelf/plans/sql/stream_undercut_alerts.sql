SELECT update_id, left_id, right_id, changed_at, l.price_numeric AS left_price, u.price_numeric AS right_price,
       round((100 * (right_price - left_price) / nullif(left_price, 0))::DECIMAL(28, 9), 2)::DECIMAL(16, 2)
           AS price_diff_pct
FROM confirmed_pairs
JOIN stage_left_catalog l ON l.product_id = left_id
JOIN priced_updates u ON (u.source_retailer, u.product_id) = ('RIGHT', right_id)
WHERE left_price > 0 AND price_diff_pct < -10
