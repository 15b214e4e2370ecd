-- What the event job delivers, apart from the ids that it hands out.
SELECT event_type, data_source, hold_id, order_number, contract_number, serial_number, registration_date,
       rule_start, rule_end, child_count, receipt_id, release_amount, 'N' AS processed_flag
FROM (
    SELECT 'REG' AS event_type, 'ERP' AS data_source, * FROM registration_events
    UNION ALL BY NAME
    SELECT 'REG' AS event_type, 'HISTORY' AS data_source, * FROM history_registration_events
    UNION ALL BY NAME
    SELECT 'CASH' AS event_type, * FROM cash_events
)
