SELECT if(tenth = 9, '0.90-1.00', format('0.{0}0-0.{0}9', tenth)) AS similarity_range, count(*) AS match_count
FROM (SELECT least(floor(semantic_similarity::DECIMAL(10, 9) * 10), 9)::INT AS tenth FROM matches_wide)
GROUP BY tenth
ORDER BY tenth DESC
