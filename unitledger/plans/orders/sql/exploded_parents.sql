-- The lines that an order extract explodes, also those that make no batch.
SELECT l.line_id, l.quantity, l.status, c.non_serial,
       coalesce(p.item_type = 'PTO' AND l.ordered_item LIKE '%TKN%', false) AS token_kit,
       coalesce(p.item_type = 'PTO' AND p.item_number LIKE '%NFR%', false) AS not_for_resale
FROM order_lines l
JOIN validate_order_lines v ON v.line_id = l.line_id AND v.new_flag = 'R'
JOIN order_line_enriched e ON e.line_id = l.line_id
JOIN line_classification c ON c.line_id = l.line_id
JOIN products p ON p.item_id = l.item_id
WHERE l.link_to_line_id IS NULL AND l.ordered_item NOT LIKE '%WARRANTY%'
