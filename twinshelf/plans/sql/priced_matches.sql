-- DuckDB divides in floating point. Casting a quotient to a wide decimal first makes it round as exact arithmetic does.
SELECT m.*, l.price_numeric AS left_price, r.price_numeric AS right_price,
       right_price - left_price AS price_difference,
       10000 * price_difference / nullif(100 * left_price, 0) AS gap,
       round(gap::DECIMAL(28, 9), 2)::DECIMAL(16, 2) AS price_diff_pct,
       CASE WHEN price_difference IS NULL THEN 'No Price Data'
            WHEN 20 * abs(price_difference) < abs(left_price) THEN 'Price Parity'
            WHEN price_difference < 0 THEN 'RIGHT is Cheaper'
            ELSE 'LEFT is Cheaper'
       END AS price_position,
       CASE WHEN gap IS NOT NULL THEN greatest(0, if(price_difference < 0, 100, 50) - abs(gap::DECIMAL(28, 13)))
       END::DOUBLE AS competitiveness_score
FROM matches_wide m
JOIN stage_left_catalog l ON l.product_id = left_id
JOIN stage_right_catalog r ON r.product_id = right_id
