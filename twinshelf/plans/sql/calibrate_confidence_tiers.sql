WITH grouped AS (
    SELECT left_id, right_id, semantic_similarity, match_confidence,
           CASE WHEN category IN (
               'ELECTRONICS', 'HOME & GARDEN', 'SPORTS & OUTDOORS', 'FASHION & ACCESSORIES', 'OFFICE SUPPLIES',
               'TOYS & GAMES', 'HEALTH & BEAUTY', 'AUTOMOTIVE', 'BOOKS & MEDIA', 'OTHER'
           ) THEN category END AS known_category
    FROM matches_wide JOIN categorize_products ON (source_retailer, product_id) = ('LEFT', left_id)
), evidence AS (
    SELECT known_category, semantic_similarity, (left_id, right_id) IN (FROM confirmed_pairs) AS is_true
    FROM grouped WHERE left_id IN (SELECT left_id FROM confirmed_pairs)
), counted AS (
    SELECT c.known_category, c.semantic_similarity AS cutoff, count(*) AS n, count(*) FILTER (e.is_true) AS t
    FROM (SELECT DISTINCT known_category, semantic_similarity FROM evidence) c
    JOIN evidence e ON e.known_category IS NOT DISTINCT FROM c.known_category
        AND e.semantic_similarity >= c.semantic_similarity
    GROUP BY ALL
), cutoffs AS (
    SELECT known_category,
           first(cutoff ORDER BY 100 * t - 85 * n DESC, cutoff) FILTER (100 * t >= 85 * n) AS high_cutoff,
           first(cutoff ORDER BY 100 * t - 72 * n DESC, cutoff) FILTER (100 * t >= 72 * n) AS medium_cutoff
    FROM counted GROUP BY ALL
)
SELECT g.*, high_cutoff, medium_cutoff,
       CASE WHEN semantic_similarity >= high_cutoff THEN 'HIGH' WHEN semantic_similarity >= medium_cutoff THEN 'MEDIUM'
            ELSE 'LOW'
       END AS calibrated_confidence
FROM grouped g LEFT JOIN cutoffs c ON g.known_category IS NOT DISTINCT FROM c.known_category
