WITH memos AS (
    SELECT order_line_id, invoice_id FROM invoice_lines WHERE trx_class = 'CM'
)
SELECT line_id, order_number, queue_flag,
       EXISTS (SELECT 1 FROM memos WHERE order_line_id = l.line_id) AS has_memo,
       (DATE '2025-07-01' - queued_at::DATE)::INTEGER AS age_days
FROM order_lines l
WHERE line_category = 'RETURN' AND status = 'CLOSED' AND queue_flag IS NOT NULL
  AND (return_of_line_id IS NOT NULL OR queue_flag <> 'P')
  AND NOT EXISTS (SELECT 1 FROM memos m JOIN order_units u ON u.return_invoice_id = m.invoice_id
                  WHERE m.order_line_id = l.line_id)
