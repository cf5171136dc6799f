SELECT match_confidence, ground_truth_label, count(*) AS match_count,
       round((100 * count(*) / total_predictions)::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS percentage
FROM match_validation JOIN model_performance USING (match_confidence)
GROUP BY match_confidence, ground_truth_label, total_predictions
