SELECT l.line_id, c.contract_number, coalesce(c.rule_start, c.start_date) AS rule_start,
       coalesce(c.rule_end, c.end_date) AS rule_end,
       CASE WHEN l.auto_register_flag = 'Y' THEN c.start_date ELSE c.auto_start END AS auto_start
FROM order_lines l
JOIN dated_covers c ON c.service_line_id = l.line_id AND c.service_item_id = l.item_id
WHERE c.cover_status IN ('ACTIVE', 'SIGNED')
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY c.record_id) = 1
