SELECT * EXCLUDE (price_position) FROM listed_prices
WHERE right_price < left_price AND price_diff_pct < -15
ORDER BY price_diff_pct, left_id, right_id
