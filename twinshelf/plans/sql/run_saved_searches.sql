SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY semantic_similarity DESC, left_id, right_id)::INT AS hit_no,
       left_id, right_id, left_name, left_description[:80] || '...' AS short_description, left_price, right_name,
       round(semantic_similarity, 3) AS similarity
FROM saved_searches JOIN matches_capped ON term <> '' AND contains(lower(left_name), lower(term))
WHERE semantic_similarity >= coalesce(min_similarity, 0.5)
  AND CASE price_range WHEN '$0-100' THEN left_price < 100
                       WHEN '$100-500' THEN left_price BETWEEN 100 AND 500
                       WHEN '$500-1000' THEN left_price BETWEEN 500 AND 1000
                       WHEN '$1000+' THEN left_price >= 1000
                       ELSE true
      END
QUALIFY hit_no <= coalesce(max_results, 25)
