SELECT ranked_by,
       row_number() OVER (
           PARTITION BY ranked_by
           ORDER BY abs(if(ranked_by = 'percent', price_diff_pct, price_difference)) DESC NULLS LAST, left_id, right_id
       )::INT AS place,
       left_id, right_id, left_name, right_name, price_difference, price_diff_pct
FROM (SELECT *, unnest(['percent', 'amount']) AS ranked_by FROM price_intelligence)
WHERE price_position = 'RIGHT is Cheaper'
QUALIFY place <= 5
