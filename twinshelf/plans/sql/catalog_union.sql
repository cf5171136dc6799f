SELECT source_retailer, product_id, product_name, description FROM staged_products
