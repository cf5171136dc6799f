-- Here the delivered catalogs stand in for left_products and right_products.
SELECT * FROM price_opportunities
