WITH product_words AS (
    SELECT source_retailer, product_id,
           unnest(regexp_extract_all(
               upper(replace(concat_ws(' ', product_name, description), 'ß', 'SS')), '[\p{L}\p{Nd}]+')) AS word
    FROM staged_products
), hits AS (
    SELECT source_retailer, product_id, upper(trim(category, ' ')) AS hinted, count(DISTINCT word) AS hit_count
    FROM product_words JOIN category_keywords ON word = upper(replace(trim(keyword, ' '), 'ß', 'SS'))
    GROUP BY ALL
)
SELECT source_retailer, product_id, coalesce(hinted, 'OTHER') AS category, coalesce(hit_count, 0)::INT AS hit_count
FROM staged_products LEFT JOIN hits USING (source_retailer, product_id)
QUALIFY row_number() OVER (PARTITION BY source_retailer, product_id ORDER BY hit_count DESC, hinted) = 1
