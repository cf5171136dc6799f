SELECT query_id, query_text, execution_time / 1000 AS execution_seconds, warehouse_name, rows_produced
FROM query_history
QUALIFY start_time >= max(start_time) OVER () - INTERVAL 1 HOUR AND contains(query_text, 'PRODUCT_MATCHES_AI')
ORDER BY execution_time DESC NULLS LAST, query_id
LIMIT 10
