WITH suspects AS (
    SELECT h.order_number, h.contract_number AS old_contract, min(u.line_id) AS service_line_id
    FROM release_holds h
    JOIN order_units u ON u.order_number = h.order_number AND u.contract_number = h.contract_number
    JOIN line_service_terms t ON t.line_id = u.line_id
    WHERE h.deferred_amount > 0 AND h.invoice_id IS NOT NULL AND h.contingency_code = 10001
      AND h.contingency_flag = 'N'
      AND t.service_class IN ('E_SUPPORT', 'E_SUBSCRIPTION', 'S_SUPPORT', 'S_SUBSCRIPTION', 'S_SOFTWARE',
                              'S_PROFESSIONAL SERVICE')
    GROUP BY ALL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY service_line_id) AS contract_count
    FROM install_base
    WHERE contract_status IN ('ACTIVE', 'SIGNED')
)
SELECT s.order_number, s.old_contract, c.record_id, c.contract_number AS new_contract, s.service_line_id, l.quantity,
       c.contract_count, c.start_date, c.end_date, c.registered_text, c.rule_start_text, c.rule_end_text
FROM suspects s
JOIN order_lines l ON l.line_id = s.service_line_id
JOIN counted c ON c.service_line_id = s.service_line_id
WHERE c.contract_count <> l.quantity AND c.cover_status IN ('ACTIVE', 'SIGNED') AND c.registered_text IS NOT NULL
