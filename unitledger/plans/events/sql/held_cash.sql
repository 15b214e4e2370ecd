-- Applied cash on invoices that are held for payment, with the invoice's first hold.
SELECT DISTINCT f.message_id, f.receipt_id, f.invoice_id, h.hold_id, h.order_number, f.amount AS release_amount,
       f.received_at
FROM inbound_feed f
JOIN release_holds h ON h.invoice_id = f.invoice_id AND h.event_type = 'CASH'
WHERE f.kind = 'CASH' AND f.status = 'APP'
QUALIFY h.hold_id = min(h.hold_id) OVER (PARTITION BY f.invoice_id)
