SELECT left_category, right_category, count(*) AS pair_count,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY left_category))::DECIMAL(28, 9), 2)::DECIMAL(5, 2)
           AS share_pct,
       row_number() OVER (PARTITION BY left_category ORDER BY count(*) DESC, right_category) = 1 AS is_main
FROM categorized_matches
WHERE match_confidence <> 'LOW' AND left_category IS NOT NULL AND right_category IS NOT NULL
GROUP BY left_category, right_category
