SELECT match_confidence, count(*) AS total_predictions, count(t.left_id) AS true_positives,
       round((100 * true_positives / total_predictions)::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS precision_pct
FROM matches_capped LEFT JOIN confirmed_pairs t USING (left_id, right_id)
WHERE match_confidence <> 'LOW'
GROUP BY match_confidence
