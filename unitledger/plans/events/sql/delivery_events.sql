SELECT DISTINCT h.hold_id, h.line_id, h.unit_row_id, l.order_number, 100 AS release_percent
FROM release_holds h
JOIN order_lines l ON l.line_id = h.line_id
WHERE h.event_type = 'DEL' AND l.status = 'CLOSED'
