SELECT h.hold_id, l.line_id, c.registration_date, c.rule_start, h.order_number,
       count(DISTINCT c.instance_id) AS license_count, coalesce(l.line_id = h.line_id, false) AS own_line
FROM release_holds h
JOIN order_lines l ON l.order_number = h.order_number
JOIN dated_covers c ON c.sold_line_id = l.line_id
WHERE h.event_type = 'REG' AND h.module_code = 'IB' AND c.license_number IS NOT NULL
  AND c.registration_date IS NOT NULL
GROUP BY ALL
