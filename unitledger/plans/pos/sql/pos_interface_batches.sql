SELECT batch_number, file_name, account_id, count(*) AS line_count, sum(quantity)::BIGINT AS net_quantity,
       coalesce(sum(quantity * selling_price), 0)::DECIMAL(28,2) AS net_amount,
       coalesce(min(date_invoiced), min(date_shipped)) AS start_date,
       coalesce(max(date_invoiced), max(date_shipped)) AS end_date,
       (SELECT greatest(max(resale_batch_id), 0) FROM resale_lines)
           + row_number() OVER (ORDER BY batch_number, file_name, account_id) AS resale_batch_id
FROM pos_validated_rows
WHERE status = 'V' AND file_name NOT IN (SELECT file_name FROM pos_validated_rows WHERE status = 'E')
GROUP BY batch_number, file_name, account_id
