SELECT * EXCLUDE (manufacturer) FROM staged_products WHERE source_retailer = 'LEFT'
