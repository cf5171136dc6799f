-- DuckDB's edit distance counts bytes, so the other letters are swapped for ASCII codes that no text uses.
WITH used AS (
    SELECT list(DISTINCT letter) AS letters
    FROM (SELECT unnest(string_split(concat(product_name, description), '')) AS letter FROM staged_products)
), swap AS (
    SELECT array_to_string(list_filter(letters, lambda c: unicode(c) > 127), '') AS wide,
           array_to_string([chr(code::INT) FOR code IN range(1, 128) IF chr(code::INT) NOT IN letters], '') AS spare
    FROM used
)
SELECT source_retailer, product_id, name_tokens, price_numeric AS price,
       list_distinct(regexp_extract_all(product_name, '[^\pZ\t-\r\x{1c}-\x{1f}\x{85}]+')) AS name_words,
       list_distinct(regexp_extract_all(
           upper(replace(coalesce(description, ''), 'ß', 'SS')), '[^\pZ\t-\r\x{1c}-\x{1f}\x{85}]+')) AS desc_words,
       translate(product_name, wide, spare) AS name_bytes,
       translate(coalesce(description, ''), wide, spare) AS desc_bytes
FROM staged_products, swap
