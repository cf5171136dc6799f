SELECT price_range, count(*) AS match_count
FROM matches_capped
JOIN (VALUES ('$0-100', -1e9, 100), ('$100-500', 100, 500), ('$500-1000', 500, 1000), ('$1000+', 1000, 1e9))
    AS bands(price_range, low, high) ON left_price >= low AND left_price < high
GROUP BY price_range, low
ORDER BY low
