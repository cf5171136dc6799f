WITH RECURSIVE links AS (
    SELECT unnest([{'here': ('LEFT', left_id), 'there': ('RIGHT', right_id)},
                   {'here': ('RIGHT', right_id), 'there': ('LEFT', left_id)}], max_depth := 2)
    FROM matches_wide WHERE match_confidence = 'HIGH'
), reached AS (
    SELECT source_retailer, product_id, (source_retailer, product_id) AS member FROM staged_products
    UNION
    SELECT source_retailer, product_id, there FROM reached JOIN links ON here = member
)
SELECT source_retailer, product_id, min(member)[1] AS cluster_retailer, min(member)[2] AS cluster_product_id,
       count(*) FILTER (member[1] = 'LEFT') AS left_members, count(*) FILTER (member[1] = 'RIGHT') AS right_members
FROM reached
GROUP BY ALL
