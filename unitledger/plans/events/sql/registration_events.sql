SELECT h.hold_id, l.order_number, t.service_class, c.serial_number, c.registration_date, c.rule_start, c.rule_end,
       h.contract_number, count(*) AS child_count
FROM registered_holds h
JOIN dated_covers c ON c.contract_number = h.contract_number
JOIN order_lines l ON l.line_id = c.service_line_id AND l.item_id = c.service_item_id
JOIN line_service_terms t ON t.line_id = l.line_id
WHERE h.data_source = 'ERP' AND c.cover_status IN ('ACTIVE', 'SIGNED', 'EXPIRED')
  AND coalesce(c.instance_status, '') <> 'EXPIRED' AND c.registration_date IS NOT NULL
  AND t.service_class = coalesce(h.service_type, t.service_class)
  AND EXISTS (SELECT 1 FROM order_units u WHERE u.line_id = l.line_id AND u.contract_number = h.contract_number)
GROUP BY ALL
