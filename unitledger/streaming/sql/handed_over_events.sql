-- The release table after both streams and then the batch job, apart from its ids.
SELECT released_by, event_type, data_source, hold_id, contract_number, serial_number, registration_date, rule_start,
       rule_end, child_count, receipt_id, message_id, invoice_id, release_amount
FROM (
    SELECT 'STREAM' AS released_by, 'REG' AS event_type, * FROM registration_release_stream
    UNION ALL BY NAME
    SELECT 'STREAM' AS released_by, 'CASH' AS event_type, * FROM cash_receipt_stream
    UNION ALL BY NAME
    SELECT 'BATCH' AS released_by, 'CASH' AS event_type, * FROM cash_events WHERE receipt_id IS NULL
)
