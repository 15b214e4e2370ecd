WITH rates AS (
    SELECT attribute1 AS source, attribute2 AS target, start_date AS day, rate
    FROM lookup_values
    WHERE lookup_type = 'DAILY_RATE' AND tag = 'Corporate'
    QUALIFY row_number() OVER (PARTITION BY attribute1, attribute2, start_date ORDER BY lookup_code) = 1
)
SELECT l.line_id,
       coalesce(a.rate, 1)::DECIMAL(18,6) AS ledger_rate,
       coalesce(b.rate, 1)::DECIMAL(18,6) AS reporting_rate,
       round(l.quantity::DECIMAL(28,0) * l.unit_price * ledger_rate, 2)::DECIMAL(18,2) AS ledger_amount,
       round(ledger_amount::DECIMAL(28,2) * reporting_rate, 2)::DECIMAL(18,2) AS usd_amount,
       coalesce(a.rate IS NULL AND l.currency <> l.ledger_currency, false)
           OR coalesce(b.rate IS NULL AND l.ledger_currency <> 'USD', false) AS rate_missing
FROM order_lines l
LEFT JOIN rates a ON a.source = l.currency AND a.target = l.ledger_currency AND a.day = l.booked_at::DATE
LEFT JOIN rates b ON b.source = l.ledger_currency AND b.target = 'USD' AND b.day = l.booked_at::DATE
WHERE l.booked_flag = 'Y'
