WITH picks AS (
    SELECT first(ground_truth_label ORDER BY semantic_similarity DESC, right_id) AS semantic,
           first(ground_truth_label ORDER BY name_jaccard DESC, right_id) AS jaccard,
           first(ground_truth_label ORDER BY name_levenshtein, right_id) AS edit_distance,
           first(ground_truth_label ORDER BY price_diff_abs NULLS LAST, right_id) AS price
    FROM match_validation JOIN all_pair_features USING (left_id, right_id)
    WHERE left_id IN (SELECT left_id FROM true_pairs)
    GROUP BY left_id
)
SELECT strategy, judged_products, correct_picks,
       round((100 * correct_picks / nullif(judged_products, 0))::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS accuracy_pct
FROM (
    SELECT count(*) AS judged_products,
           count(*) FILTER (semantic = 'TRUE_MATCH') AS semantic, count(*) FILTER (jaccard = 'TRUE_MATCH') AS jaccard,
           count(*) FILTER (edit_distance = 'TRUE_MATCH') AS edit_distance,
           count(*) FILTER (price = 'TRUE_MATCH') AS price
    FROM picks
) UNPIVOT (correct_picks FOR strategy IN (semantic, jaccard, edit_distance, price))
