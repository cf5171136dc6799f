WITH daily AS (
    SELECT price_date, source_retailer, product_id, price_numeric AS price
    FROM (SELECT DISTINCT changed_at::DATE AS price_date FROM listing_updates)
    JOIN listing_versions ON valid_since::DATE <= price_date
    QUALIFY row_number() OVER (
        PARTITION BY price_date, source_retailer, product_id ORDER BY valid_since DESC, update_id DESC NULLS FIRST
    ) = 1
)
SELECT price_date, source_retailer, category, count(*) AS product_count,
       100 * exp(avg(ln(price / price_numeric))) AS price_index,
       count(*) FILTER (price > price_numeric) AS above_base_count,
       count(*) FILTER (price < price_numeric) AS below_base_count
FROM daily
JOIN staged_products USING (source_retailer, product_id)
JOIN categorize_products USING (source_retailer, product_id)
WHERE price > 0 AND price_numeric > 0
GROUP BY ALL
