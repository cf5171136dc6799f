WITH winners AS (
    SELECT source_retailer, product_id, valid_since, price_numeric AS price
    FROM listing_versions
    QUALIFY row_number() OVER (
        PARTITION BY source_retailer, product_id, valid_since ORDER BY update_id DESC NULLS FIRST
    ) = 1
), ours AS (
    SELECT * FROM winners WHERE source_retailer = 'LEFT'
), theirs AS (
    SELECT * FROM winners WHERE source_retailer = 'RIGHT'
), instants AS (
    SELECT left_id, right_id, valid_since AS instant FROM confirmed_pairs JOIN ours ON product_id = left_id
    UNION SELECT left_id, right_id, valid_since FROM confirmed_pairs JOIN theirs ON product_id = right_id
), states AS (
    SELECT left_id, right_id, instant, l.price AS left_price, r.price AS right_price,
           abs(round((10000 * (r.price - l.price) / nullif(l.price, 0))::DECIMAL(28, 7))::BIGINT) AS gap,
           coalesce(r.price < l.price AND gap > 1000, false) AS undercut
    FROM instants
    ASOF LEFT JOIN ours l ON l.product_id = left_id AND l.valid_since <= instant
    ASOF LEFT JOIN theirs r ON r.product_id = right_id AND r.valid_since <= instant
), marked AS (
    SELECT *,
           CASE WHEN left_price IS NULL OR right_price IS NULL THEN 'NO_PRICE'
                WHEN left_price <> lag(left_price) OVER pair AND right_price <> lag(right_price) OVER pair THEN 'BOTH'
                WHEN left_price <> lag(left_price) OVER pair THEN 'LEFT'
                ELSE 'RIGHT'
           END AS cause,
           min(instant) FILTER (NOT undercut) OVER (pair ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at
    FROM states
    WINDOW pair AS (PARTITION BY left_id, right_id ORDER BY instant)
)
SELECT s.left_id, s.right_id, min(s.instant) AS started_at, s.ended_at,
       arg_min(s.left_price, s.instant) AS start_left_price, arg_min(s.right_price, s.instant) AS start_right_price,
       (max(s.gap) * 0.01)::DECIMAL(16, 2) AS deepest_pct, e.cause AS ended_by
FROM marked s LEFT JOIN marked e ON e.left_id = s.left_id AND e.right_id = s.right_id AND e.instant = s.ended_at
WHERE s.undercut
GROUP BY s.left_id, s.right_id, s.ended_at, e.cause
