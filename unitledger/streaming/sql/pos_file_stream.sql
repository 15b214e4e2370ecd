SELECT l.batch_number, l.file_name, count(*) AS data_lines,
       count(*) FILTER (NOT l.well_formed) AS malformed_lines,
       count(*) FILTER (l.well_formed AND m.layout IS NULL) AS unmapped_lines,
       count(*) FILTER (p.status = 'E') AS bad_lines,
       count(*) FILTER (p.status = 'S') AS accepted_lines,
       coalesce(sum(p.quantity), 0)::BIGINT AS net_quantity
FROM pos_file_load l
LEFT JOIN pos_column_map m ON m.record_id = l.record_id
LEFT JOIN pos_parse p ON p.record_id = l.record_id
GROUP BY ALL
