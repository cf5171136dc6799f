SELECT left_id, right_id, left_name, left_description[:80] || '...' AS short_description, left_price, right_name,
       round(semantic_similarity, 3) AS similarity
FROM matches_capped
WHERE contains(lower(left_name), 'camera')
ORDER BY semantic_similarity DESC, left_id, right_id
LIMIT 25
