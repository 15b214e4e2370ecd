-- The batches with a credit memo whose reason says that the goods came back.
WITH memos AS (
    SELECT i.invoice_id
    FROM invoice_lines i
    JOIN lookup_values r ON r.lookup_type = 'CREDIT_REASON' AND r.lookup_code = i.reason_code
    WHERE i.trx_class = 'CM' AND r.tag = 'Y'
)
SELECT DISTINCT batch_id
FROM order_units
WHERE return_invoice_id IN (SELECT invoice_id FROM memos) OR rebate_invoice_id IN (SELECT invoice_id FROM memos)
