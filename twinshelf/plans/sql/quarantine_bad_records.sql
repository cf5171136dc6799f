SELECT file_name, record_no, file_kind, outcome AS reason, record_text
FROM checked_records
WHERE outcome NOT IN ('loaded', 'skipped')
