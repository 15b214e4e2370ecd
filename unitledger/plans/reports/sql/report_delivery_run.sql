WITH registration_values AS (
    SELECT coalesce(COLUMNS(*)::VARCHAR, '')
    FROM (
        SELECT * REPLACE (upper(strftime(start_date, '%d-%b-%y')) AS start_date,
                          upper(strftime(end_date, '%d-%b-%y')) AS end_date)
        FROM registration_report)
), registration_lines AS (
    SELECT replace(concat_ws('~', *COLUMNS(*)), chr(10), '') AS line_text FROM registration_values
), exception_values AS (
    SELECT file_name AS source_file, record_id, split_no, batch_number, quantity, selling_price,
           upper(strftime(date_invoiced, '%d-%b-%y')) AS date_invoiced,
           '"' || replace(COLUMNS('^(?:.*_name|loaded_by|reason|(?:invoice|item|serial)_number)$'), '"', '""')
               || '"' AS '\0'
    FROM pos_exception_report
)
SELECT 'REGISTRATION' AS report, NULL::VARCHAR AS source_file, 1 + row_number() OVER (ORDER BY line_text) AS line_no,
       line_text
FROM registration_lines
UNION ALL
SELECT 'EXCEPTIONS', source_file, 1 + row_number() OVER (PARTITION BY source_file ORDER BY record_id, split_no),
       replace(concat(record_id, ',', split_no, ',', batch_number, ',', file_name, ',', loaded_by, ',', invoice_number,
                      ',', date_invoiced, ',', item_number, ',', serial_number, ',', quantity, ',', selling_price, ',',
                      reseller_name, ',', end_cust_name, ',', reason), chr(10), '')
FROM exception_values
