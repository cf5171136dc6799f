-- Prices are looked up in price_values, which reads each distinct text once.
SELECT source_retailer, price AS price_raw, price_numeric, count(*) AS row_count
FROM raw_listings JOIN price_values USING (price)
GROUP BY ALL
