WITH delivered AS (
    SELECT source_retailer, id AS product_id,
           upper(replace(trim(name, ' '), 'ß', 'SS')) AS product_name,
           trim(description, ' ') AS description,
           upper(replace(trim(manufacturer, ' '), 'ß', 'SS')) AS manufacturer,
           price_numeric
    FROM load_catalog_files r LEFT JOIN delivered_price_values USING (price)
    WHERE trim(name, ' ') <> ''
    QUALIFY row_number() OVER (
        PARTITION BY source_retailer, id
        ORDER BY loaded_at DESC, name DESC, r.description DESC NULLS LAST, price DESC NULLS LAST,
                 r.manufacturer DESC NULLS LAST
    ) = 1
)
SELECT source_retailer, product_id,
       CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'missing' ELSE 'changed'
       END AS change_type,
       [
           field FOR field IN [
               if(o.product_name IS DISTINCT FROM n.product_name, 'product_name', NULL),
               if(o.description IS DISTINCT FROM n.description, 'description', NULL),
               if(o.manufacturer IS DISTINCT FROM n.manufacturer, 'manufacturer', NULL),
               if(o.price_numeric IS DISTINCT FROM n.price_numeric, 'price_numeric', NULL)
           ] IF field IS NOT NULL AND o.product_id = n.product_id
       ] AS changed_fields,
       o.product_name AS old_name, n.product_name AS new_name,
       o.price_numeric AS old_price, n.price_numeric AS new_price, new_price - old_price AS price_change
FROM staged_products o FULL JOIN delivered n USING (source_retailer, product_id)
WHERE change_type <> 'changed' OR len(changed_fields) > 0
