SELECT left_cheaper_count, right_cheaper_count, price_parity_count AS parity_count,
       CASE sign(left_cheaper_count - right_cheaper_count) WHEN 1 THEN 'LEFT' WHEN -1 THEN 'RIGHT' ELSE 'TIE'
       END AS cheaper_retailer
FROM price_groups
WHERE product_category IS NULL AND price_position IS NULL
