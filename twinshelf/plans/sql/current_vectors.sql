SELECT * FROM usable_vectors
QUALIFY row_number() OVER (PARTITION BY source_retailer, product_id ORDER BY created_at DESC, embedding DESC) = 1
