SELECT * EXCLUDE (received_at)
FROM held_cash
QUALIFY receipt_id IS NULL OR row_number() OVER (PARTITION BY receipt_id ORDER BY message_id) = 1
