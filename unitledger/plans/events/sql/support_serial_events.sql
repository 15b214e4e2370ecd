SELECT DISTINCT h.hold_id, c.contract_number, c.registration_date, c.rule_start, c.rule_end, h.line_id, h.serial_number
FROM release_holds h
JOIN order_lines l ON l.line_id = h.line_id
JOIN dated_covers c ON c.service_line_id = h.line_id AND c.serial_number = h.serial_number
                   AND c.service_item_id = l.item_id
WHERE h.event_type = 'REG' AND c.registration_date IS NOT NULL
