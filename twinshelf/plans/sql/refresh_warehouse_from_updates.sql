WITH versions AS (
    SELECT 'old' AS age, source_retailer, product_id, price_numeric FROM staged_products
    UNION ALL
    SELECT 'new', source_retailer, product_id, price_numeric FROM merge_listing_updates
), embedded AS (
    SELECT * FROM versions JOIN usable_vectors USING (source_retailer, product_id)
    WHERE age = 'new' OR created_at < TIMESTAMP '2024-02-01'
    QUALIFY row_number() OVER (
        PARTITION BY age, source_retailer, product_id ORDER BY created_at DESC, embedding DESC
    ) = 1
), undercut AS (
    SELECT age, l.product_id AS left_id, r.product_id AS right_id,
           l.price_numeric AS ours, r.price_numeric AS theirs,
           round((10000 * (theirs - ours) / nullif(100 * ours, 0))::DECIMAL(28, 9), 2)::DECIMAL(16, 2) AS pct
    FROM embedded l JOIN embedded r USING (age)
    WHERE l.source_retailer = 'LEFT' AND r.source_retailer = 'RIGHT' AND theirs < ours AND abs(pct) > 10
      AND round(list_cosine_similarity(l.embedding, r.embedding), 9) >= 0.70
)
SELECT left_id, right_id,
       CASE WHEN o.age IS NULL THEN 'opened'
            WHEN n.age IS NULL THEN 'closed'
            WHEN o.ours <> n.ours OR o.theirs <> n.theirs THEN 'repriced'
            ELSE 'unchanged'
       END AS change_type,
       o.ours AS old_left_price, o.theirs AS old_right_price, o.pct AS old_price_diff_pct,
       n.ours AS new_left_price, n.theirs AS new_right_price, n.pct AS new_price_diff_pct
FROM (FROM undercut WHERE age = 'old') o FULL JOIN (FROM undercut WHERE age = 'new') n USING (left_id, right_id)
