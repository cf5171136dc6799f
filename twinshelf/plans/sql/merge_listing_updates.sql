SELECT *,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN bool_or(update_id IS NULL) OVER product THEN 'updated'
            ELSE 'inserted'
       END AS merge_action
FROM listing_versions
WINDOW product AS (PARTITION BY source_retailer, product_id)
QUALIFY row_number() OVER (product ORDER BY valid_since DESC, update_id DESC NULLS FIRST) = 1
