WITH loads AS (
    SELECT batch_number, file_name, valid_rows, error_rows,
           CASE WHEN error_rows > 0 THEN 'BLOCKED' WHEN valid_rows > 0 THEN 'INTERFACED' ELSE 'EMPTY' END AS result
    FROM pos_upload_counts
)
SELECT l.batch_number, l.file_name, (count(e.batch_number) + 1)::INTEGER AS attempt, l.valid_rows, l.error_rows,
       l.result AS outcome, CASE WHEN l.result = 'INTERFACED' THEN l.valid_rows ELSE 0 END AS interfaced_rows,
       l.result = 'INTERFACED' AND coalesce(arg_max(e.result, e.batch_number) = 'BLOCKED', false) AS corrected,
       coalesce(bool_or(e.result = 'INTERFACED'), false) AS interfaced_before
FROM loads l
LEFT JOIN loads e ON e.file_name = l.file_name AND e.batch_number < l.batch_number
GROUP BY l.batch_number, l.file_name, l.valid_rows, l.error_rows, l.result
