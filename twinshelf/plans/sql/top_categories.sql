SELECT row_number() OVER (ORDER BY count(*) DESC, category)::INT AS place, category, count(*) AS product_count
FROM categorize_products
WHERE category IS NOT NULL
GROUP BY category
ORDER BY place
LIMIT 5
