SELECT record_id, batch_number, string_split(file_path, '/')[-1] AS file_name, line_no,
       regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_formed,
       CASE WHEN well_formed THEN list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
           lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
       END AS fields
FROM pos_rows
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
