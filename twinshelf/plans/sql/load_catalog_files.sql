SELECT file_kind AS source_retailer, file_name, ids[1] AS id, fields[2] AS name, fields[3] AS description,
       CASE WHEN file_kind = 'RIGHT' THEN fields[4] END AS manufacturer, fields[-1] AS price, uploaded_at AS loaded_at
FROM checked_records
WHERE outcome = 'loaded' AND file_kind <> 'TRUTH'
