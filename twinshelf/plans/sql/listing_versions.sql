SELECT source_retailer, product_id, product_name, description, manufacturer, price_numeric,
       loaded_timestamp AS valid_since, NULL::BIGINT AS update_id
FROM staged_products
UNION ALL
SELECT source_retailer, product_id, upper(replace(trim(name, ' '), 'ß', 'SS')), trim(description, ' '),
       if(source_retailer = 'RIGHT', upper(replace(trim(manufacturer, ' '), 'ß', 'SS')), NULL), price_numeric,
       changed_at, update_id
FROM priced_updates
WHERE trim(name, ' ') <> '' AND source_retailer IN ('LEFT', 'RIGHT')
