SELECT product_category, count(*) AS pair_count, avg(price_difference) AS avg_price_difference
FROM price_opportunities
GROUP BY ALL
