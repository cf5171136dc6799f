WITH cut AS (
    SELECT *, regexp_extract_all(record_text || ',', '( *"([^"]|"")*" *| *([^", ][^,]*)?),', 1) AS pieces
    FROM upload_records
    WHERE file_kind IN ('LEFT', 'RIGHT', 'TRUTH')
), unquoted AS (
    SELECT *,
           list_transform(pieces, lambda p: trim(p, ' '))
               .list_transform(lambda p: CASE WHEN p LIKE '"%' THEN replace(p[2:-2], '""', '"') ELSE p END)
               .list_transform(lambda p: CASE WHEN p NOT IN ('', 'NULL', 'null', '\N') THEN p END) AS fields,
           list_transform(fields, lambda f: try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT)) AS ids
    FROM cut
)
SELECT *,
       CASE WHEN record_no = 1 OR trim(record_text, ' ') = '' THEN 'skipped'
            WHEN array_to_string(pieces, ',') <> record_text
              OR len(fields) <> CASE file_kind WHEN 'LEFT' THEN 4 WHEN 'RIGHT' THEN 5 ELSE 2 END THEN 'malformed'
            WHEN ids[1] IS NULL OR file_kind = 'TRUTH' AND ids[2] IS NULL THEN 'bad_id'
            WHEN file_kind <> 'TRUTH' AND (length(fields[2]) > 500 OR length(fields[3]) > 2000
                                           OR length(fields[4]) > 200 OR length(fields[-1]) > 50) THEN 'too_long'
            ELSE 'loaded'
       END AS outcome
FROM unquoted
