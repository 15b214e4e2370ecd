SELECT receipt_id, message_id, received_at, invoice_id, hold_id, release_amount
FROM held_cash
WHERE receipt_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY received_at, message_id) = 1
