SELECT file_name, file_kind, count(*) AS records_seen,
       count(*) FILTER (outcome = 'loaded') AS rows_loaded,
       count(*) FILTER (outcome NOT IN ('loaded', 'skipped')) AS rows_rejected,
       count(*) FILTER (outcome = 'skipped') AS records_skipped
FROM checked_records
GROUP BY ALL
