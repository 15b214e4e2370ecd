SELECT g.contract_number,
       (SELECT min(l.order_number) FROM install_base b JOIN order_lines l ON l.line_id = b.service_line_id
        WHERE b.contract_number = g.contract_number) AS order_number,
       g.grace_days
FROM grace_period_changes g
WHERE g.outcome = 'CHANGED'
