SELECT *
FROM (
    SELECT count(*) AS total_matches, count(DISTINCT left_id) AS unique_left_matched,
           count(DISTINCT right_id) AS unique_right_matched, round(avg(semantic_similarity), 3) AS avg_similarity,
           count(*) FILTER (match_confidence = 'HIGH') AS high_confidence_count,
           count(*) FILTER (match_confidence = 'MEDIUM') AS medium_confidence_count,
           count(*) FILTER (match_confidence = 'LOW') AS low_confidence_count
    FROM matches_capped
), (
    SELECT round(avg(precision_pct)::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS avg_precision FROM precision_by_tier
), (
    SELECT count(*) AS products_with_price_intel,
           round(avg(price_diff_pct)::DECIMAL(28, 7), 2)::DECIMAL(16, 2) AS avg_price_diff_pct,
           count(*) FILTER (price_position = 'RIGHT is Cheaper') AS right_cheaper_count,
           count(*) FILTER (price_position = 'LEFT is Cheaper') AS left_cheaper_count
    FROM price_intelligence_unpriced
), (
    SELECT count(DISTINCT category) AS unique_categories, count(*) AS products_categorized FROM categorize_products
)
