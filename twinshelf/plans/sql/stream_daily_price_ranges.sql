SELECT source_retailer, product_id, changed_at::DATE AS price_date, count(*) AS update_count,
       min(price_numeric) AS low_price, max(price_numeric) AS high_price,
       last(price_numeric ORDER BY changed_at, update_id) AS close_price
FROM priced_updates
WHERE price_numeric IS NOT NULL
GROUP BY ALL
