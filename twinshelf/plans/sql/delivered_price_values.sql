SELECT price,
       CASE WHEN regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(round(try_cast(number AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2))
       END AS price_numeric
FROM (
    SELECT price, regexp_replace(price, '[$, ]', '', 'g') AS number
    FROM (SELECT DISTINCT price FROM load_catalog_files)
)
