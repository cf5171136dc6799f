SELECT * FROM listed_prices ORDER BY abs(price_diff_pct) DESC NULLS LAST, left_id, right_id LIMIT 20
