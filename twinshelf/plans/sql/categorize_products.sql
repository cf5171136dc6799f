SELECT source_retailer, product_id, product_name, reply AS ai_category,
       upper(replace(trim(reply, ' '), 'ß', 'SS')) AS category
FROM staged_products LEFT JOIN category_replies USING (source_retailer, product_id)
QUALIFY row_number() OVER (PARTITION BY source_retailer, product_id ORDER BY replied_at DESC, reply DESC NULLS LAST) = 1
