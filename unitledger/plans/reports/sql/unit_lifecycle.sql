WITH traced AS (
    SELECT u.unit_row_id, u.batch_id, u.serial_number, u.ship_date, u.return_invoice_id,
           (SELECT min(i.invoice_date) FROM invoice_lines i
            WHERE i.trx_class = 'INV' AND i.line_type = 'LINE' AND i.order_line_id = u.line_id) AS invoice_date,
           (SELECT min(r.sale_date) FROM resale_lines r
            WHERE r.status IN ('PROCESSED', 'CLOSED') AND r.quantity > 0
              AND r.link_ref = u.batch_id::VARCHAR) AS resale_date,
           (SELECT min(f.event_at)::DATE FROM inbound_feed f
            WHERE f.kind IN ('REGISTRATION', 'WARRANTY') AND f.status = 'SUCCESS'
              AND f.contract_number = u.contract_number) AS registration_date
    FROM order_units u
    WHERE u.status = 'CLOSED' AND u.parent_flag = 'Y'
)
SELECT * EXCLUDE (return_invoice_id),
       CASE WHEN return_invoice_id IS NOT NULL THEN 'RETURNED'
            WHEN registration_date IS NOT NULL THEN 'REGISTERED'
            WHEN resale_date IS NOT NULL THEN 'RESOLD'
            WHEN invoice_date IS NOT NULL THEN 'INVOICED'
            ELSE 'SHIPPED'
       END AS stage
FROM traced
