WITH messages AS (
    SELECT DISTINCT contract_number, event_at
    FROM inbound_feed
    WHERE kind IN ('REGISTRATION', 'WARRANTY') AND event_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
), parties AS (
    SELECT party_id, arg_min(party_name, site_use_id) AS party_name FROM customer_sites GROUP BY party_id
)
SELECT n.party_name AS customer, l.order_number, c.contract_number, p.product_category, c.registered_text,
       c.rule_start_text, c.rule_end_text, c.start_date, c.end_date, c.serial_number, t.service_class,
       c.auto_start_text, count(*) AS child_count
FROM messages m
JOIN dated_covers c ON c.contract_number = m.contract_number AND c.registration_date = m.event_at::DATE
LEFT JOIN order_lines l ON l.line_id = c.service_line_id
LEFT JOIN line_service_terms t ON t.line_id = l.line_id
LEFT JOIN products p ON p.item_id = c.service_item_id
LEFT JOIN parties n ON n.party_id = c.party_id
WHERE c.service_line_id IS NULL AND p.item_number NOT LIKE 'SVX%'
   OR l.item_id = c.service_item_id AND l.ordered_item NOT LIKE 'SVX%'
      AND coalesce(l.order_source, '') <> 'Co-Term with Quote'
GROUP BY ALL
