SELECT * FROM load_catalog_files WHERE source_retailer = 'LEFT'
