SELECT left_id, right_id, l.price_numeric AS left_price, r.price_numeric AS right_price,
       right_price - left_price AS price_difference,
       round((100 * price_difference / nullif(left_price, 0))::DECIMAL(28, 9), 2)::DECIMAL(16, 2) AS price_diff_pct,
       CASE WHEN price_difference IS NULL THEN 'No Price Data'
            WHEN 20 * abs(price_difference) < abs(left_price) THEN 'Price Parity'
            WHEN price_difference < 0 THEN 'RIGHT is Cheaper'
            ELSE 'LEFT is Cheaper'
       END AS price_position
FROM confirmed_pairs
JOIN merge_listing_updates l ON (l.source_retailer, l.product_id) = ('LEFT', left_id)
JOIN merge_listing_updates r ON (r.source_retailer, r.product_id) = ('RIGHT', right_id)
