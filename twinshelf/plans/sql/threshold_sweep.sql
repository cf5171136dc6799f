SELECT threshold, predictions, true_positives,
       round((100 * true_positives / nullif(predictions, 0))::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS precision_pct,
       round((100 * true_positives / nullif(truth, 0))::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS recall_pct,
       round((200 * true_positives / nullif(predictions + truth, 0))::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS f1_pct
FROM (
    SELECT threshold, count(left_id) AS predictions,
           count(*) FILTER (ground_truth_label = 'TRUE_MATCH') AS true_positives,
           (SELECT count(*) FROM confirmed_pairs) AS truth
    FROM (SELECT (unnest(range(55, 100)) * 0.01)::DECIMAL(3, 2) AS threshold)
    LEFT JOIN match_validation ON semantic_similarity::DECIMAL(10, 9) >= threshold
    GROUP BY threshold
)
ORDER BY threshold
