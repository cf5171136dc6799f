SELECT count(*) AS total_products, count(left_id) AS high_matched_products,
       round((100 * count(left_id) / nullif(count(*), 0))::DECIMAL(28, 9), 2)::DECIMAL(5, 2) AS high_confidence_pct
FROM stage_left_catalog
LEFT JOIN (SELECT DISTINCT left_id FROM matches_wide WHERE match_confidence = 'HIGH') ON product_id = left_id
