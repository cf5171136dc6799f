-- The mean is rounded in whole hundredths, as percentages can be too large for floating point.
WITH daily AS (
    SELECT price_date, source_retailer, product_id, price_numeric AS price
    FROM (SELECT DISTINCT changed_at::DATE AS price_date FROM listing_updates)
    JOIN listing_versions ON valid_since::DATE <= price_date
    QUALIFY row_number() OVER (
        PARTITION BY price_date, source_retailer, product_id ORDER BY valid_since DESC, update_id DESC NULLS FIRST
    ) = 1
), compared AS (
    SELECT l.price_date,
           CASE WHEN r.price - l.price IS NULL THEN 'No Price Data'
                WHEN 20 * abs(r.price - l.price) < abs(l.price) THEN 'Price Parity'
                WHEN r.price < l.price THEN 'RIGHT is Cheaper'
                ELSE 'LEFT is Cheaper'
           END AS price_position,
           round((10000 * (r.price - l.price) / nullif(l.price, 0))::DECIMAL(28, 7))::BIGINT AS gap
    FROM confirmed_pairs
    JOIN daily l ON (l.source_retailer, l.product_id) = ('LEFT', left_id)
    JOIN daily r ON (r.source_retailer, r.product_id, r.price_date) = ('RIGHT', right_id, l.price_date)
)
SELECT price_date, price_position, count(*) AS pair_count,
       (sign(sum(gap)) * ((2 * abs(sum(gap)) + count(gap)) // (2 * count(gap))) * 0.01)::DECIMAL(16, 2)
           AS avg_price_diff_pct
FROM compared
GROUP BY ALL
