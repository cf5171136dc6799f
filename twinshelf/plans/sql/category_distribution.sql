SELECT category, source_retailer, count(*) AS product_count FROM categorize_products GROUP BY ALL
