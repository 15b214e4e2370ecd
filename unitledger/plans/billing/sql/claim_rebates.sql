WITH claims AS (
    SELECT *
    FROM invoice_lines
    WHERE (queue_flag = 'N' OR invoice_line_id IN (SELECT invoice_line_id FROM capture_claim_credits))
      AND claim_program = 'SPR' AND claim_doc NOT LIKE 'INV%'
    QUALIFY row_number() OVER (PARTITION BY claim_unit_ref ORDER BY invoice_line_id) = 1
)
SELECT u.unit_row_id, u.batch_id, c.invoice_line_id, c.invoice_id,
       c.invoice_id || '-' || u.unit_row_id AS invoice_line_key, u.invoice_id AS original_invoice_id,
       CASE WHEN u.ext_price = 0 THEN 0 ELSE c.amount END::DECIMAL(18,2) AS amount,
       CASE WHEN u.non_serial_flag = 'Y' THEN c.quantity ELSE 1 END AS quantity,
       0::DECIMAL(18,2) AS cost
FROM order_units u
JOIN claims c ON c.claim_unit_ref = u.batch_id::VARCHAR
WHERE u.rebate_invoice_id IS NULL
