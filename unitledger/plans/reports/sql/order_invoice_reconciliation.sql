WITH units AS (
    SELECT line_id, sum(ext_price) AS amount FROM order_units WHERE status = 'CLOSED' GROUP BY ALL
), invoices AS (
    SELECT order_line_id AS line_id, sum(amount) AS amount
    FROM invoice_lines
    WHERE trx_class = 'INV' AND line_type = 'LINE'
    GROUP BY ALL
)
SELECT l.line_id, l.order_number,
       coalesce(round(l.quantity * l.unit_price::DECIMAL(28,4), 2), 0)::DECIMAL(28,2) AS order_amount,
       coalesce(u.amount, 0)::DECIMAL(28,2) AS unit_amount,
       coalesce(i.amount, 0)::DECIMAL(28,2) AS invoiced_amount,
       CASE WHEN u.line_id IS NULL THEN 'NOT_EXTRACTED'
            WHEN i.line_id IS NULL THEN 'NOT_INVOICED'
            WHEN abs(unit_amount - order_amount) > 0.01 * abs(coalesce(l.quantity, 0)) THEN 'UNITS_DIFFER'
            WHEN abs(invoiced_amount - order_amount) > 0.01 * abs(coalesce(l.quantity, 0)) THEN 'INVOICE_DIFFERS'
            ELSE 'OK'
       END AS finding
FROM order_lines l
LEFT JOIN units u ON u.line_id = l.line_id
LEFT JOIN invoices i ON i.line_id = l.line_id
WHERE l.line_category = 'ORDER' AND l.status = 'CLOSED' AND l.queue_flag = 'P'
