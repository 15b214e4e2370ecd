WITH billed AS (
    SELECT u.batch_id, arg_min(i.invoice_id, i.invoice_line_id) AS invoice_id
    FROM order_lines l
    JOIN invoice_lines i ON i.order_line_id = l.line_id AND i.item_id = l.item_id
    JOIN order_units u ON u.line_id = l.line_id
    WHERE l.queue_flag = 'P' AND l.invoice_flag = 'R' AND l.status = 'CLOSED'
      AND (l.top_model_line_id IS NULL OR l.top_model_line_id = l.line_id)
      AND l.line_kind NOT IN ('CLASS', 'OPTION', 'CONFIG', 'INCLUDED')
      AND i.trx_class = 'INV' AND i.origin = 'ORDER ENTRY' AND i.line_type = 'LINE'
      AND (u.status IS NULL OR u.status <> 'BACKORDER')
    GROUP BY u.batch_id
)
SELECT u.unit_row_id, u.batch_id,
       CASE WHEN b.batch_id IS NULL THEN 'KEEP' WHEN u.invoice_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action,
       coalesce(u.invoice_id, b.invoice_id) AS invoice_id,
       coalesce(u.invoice_id, b.invoice_id) || '-' || u.unit_row_id AS invoice_line_key,
       CASE WHEN b.batch_id IS NULL THEN u.billed_amount ELSE u.ext_price END AS amount
FROM order_units u
LEFT JOIN billed b ON b.batch_id = u.batch_id
WHERE b.batch_id IS NOT NULL OR u.invoice_id IS NOT NULL
