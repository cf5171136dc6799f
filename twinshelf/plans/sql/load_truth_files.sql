SELECT file_name, ids[1] AS left_id, ids[2] AS right_id
FROM checked_records
WHERE outcome = 'loaded' AND file_kind = 'TRUTH'
