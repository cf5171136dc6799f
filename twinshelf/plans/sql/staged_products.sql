-- DuckDB upper-cases one letter at a time, so the sharp s is expanded by hand here and in the other statements.
SELECT product_id,
       upper(replace(trim(name, ' '), 'ß', 'SS')) AS product_name,
       trim(description, ' ') AS description,
       upper(replace(trim(manufacturer, ' '), 'ß', 'SS')) AS manufacturer,
       price_numeric,
       price AS price_raw,
       source_retailer,
       list_sort(list_distinct(string_split(product_name, ' '))) AS name_tokens,
       loaded_at AS loaded_timestamp
FROM raw_listings r LEFT JOIN price_values USING (price)
WHERE trim(name, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY source_retailer, product_id
    ORDER BY loaded_at DESC, name DESC, r.description DESC NULLS LAST, price DESC NULLS LAST,
             r.manufacturer DESC NULLS LAST
) = 1
