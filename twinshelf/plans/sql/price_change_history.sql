WITH marked AS (
    SELECT *,
           row_number() OVER timeline = 1 OR price_numeric IS DISTINCT FROM lag(price_numeric) OVER timeline AS begins
    FROM priced_updates
    WINDOW timeline AS (PARTITION BY source_retailer, product_id ORDER BY changed_at, update_id)
), numbered AS (
    SELECT *,
           count(*) FILTER (begins) OVER (PARTITION BY source_retailer, product_id ORDER BY changed_at, update_id)
               AS version_no
    FROM marked
)
SELECT source_retailer, product_id, version_no, price_numeric, lag(price_numeric) OVER versions AS previous_price,
       min(changed_at) AS valid_from, lead(min(changed_at)) OVER versions AS valid_to, count(*) AS update_count
FROM numbered
GROUP BY source_retailer, product_id, version_no, price_numeric
WINDOW versions AS (PARTITION BY source_retailer, product_id ORDER BY version_no)
