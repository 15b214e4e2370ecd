SELECT data_source, hold_id, order_number, contract_number, serial_number, registration_date, rule_start, rule_end,
       child_count
FROM released_event_details
WHERE event_type = 'REG'
