SELECT * FROM staged_products WHERE source_retailer = 'RIGHT'
