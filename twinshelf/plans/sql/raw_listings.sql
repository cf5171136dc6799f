SELECT 'LEFT' AS source_retailer, id AS product_id, name, description, NULL AS manufacturer, price, loaded_at
FROM left_products
UNION ALL
SELECT 'RIGHT', id, name, description, manufacturer, price, loaded_at
FROM right_products
