-- The summary of an upload, apart from its links.
WITH files AS (
    SELECT DISTINCT batch_number, string_split(file_path, '/')[-1] AS file_name FROM pos_rows
), units AS (
    SELECT batch_number, file_name, count(*) AS unit_rows, count(*) FILTER (status = 'V') AS valid_rows,
           count(*) FILTER (status = 'E') AS error_rows, count(*) FILTER (status = 'N') AS unchecked_rows
    FROM pos_validated_rows
    GROUP BY ALL
), interfaced AS (
    SELECT batch_number, file_name, sum(line_count)::BIGINT AS lines FROM pos_interface_batches GROUP BY ALL
)
SELECT batch_number, file_name, coalesce(t.data_lines, 0) AS data_lines,
       coalesce(t.data_lines - t.accepted_lines, 0) AS rejected_lines,
       coalesce(u.unit_rows, 0) AS unit_rows, coalesce(u.valid_rows, 0) AS valid_rows,
       coalesce(u.error_rows, 0) AS error_rows, coalesce(u.unchecked_rows, 0) AS unchecked_rows,
       coalesce(i.lines, 0) AS interfaced_rows,
       CASE WHEN i.lines > 0 THEN 'INTERFACED'
            WHEN sum(u.error_rows) OVER (PARTITION BY file_name) > 0 THEN 'BLOCKED'
            ELSE 'EMPTY'
       END AS outcome
FROM files
LEFT JOIN pos_file_stream t USING (batch_number, file_name)
LEFT JOIN units u USING (batch_number, file_name)
LEFT JOIN interfaced i USING (batch_number, file_name)
