WITH claims AS (
    SELECT invoice_line_id, account_id, amount,
           CASE WHEN claim_doc LIKE 'INV%' THEN claim_unit_ref || '-H'
                WHEN claim_doc IS NOT NULL THEN claim_unit_ref
           END AS unit_ref
    FROM invoice_lines
    WHERE trx_class = 'CM' AND line_type = 'LINE' AND claim_program = 'SPR'
), backed AS (
    SELECT c.invoice_line_id, c.unit_ref, bool_or(credited OR returned AND NOT sold) AS came_back,
           bool_or(sold) AS resold
    FROM claims c
    LEFT JOIN accounts a ON a.account_id = c.account_id
    JOIN channel_unit_pool u ON u.unit_ref = c.unit_ref
    WHERE CASE WHEN u.source = 'R' THEN u.account_id = c.account_id ELSE u.party_id = a.party_id END
    GROUP BY ALL
)
SELECT c.invoice_line_id, c.account_id, c.unit_ref, c.amount,
       CASE WHEN c.unit_ref IS NULL THEN 'UNNAMED'
            WHEN b.invoice_line_id IS NULL THEN 'NO_UNIT'
            WHEN min(b.invoice_line_id) OVER (PARTITION BY c.unit_ref) < c.invoice_line_id THEN 'REPEATED'
            WHEN came_back THEN 'RETURNED'
            WHEN NOT resold THEN 'NOT_RESOLD'
            ELSE 'OK'
       END AS finding
FROM claims c
LEFT JOIN backed b ON b.invoice_line_id = c.invoice_line_id
