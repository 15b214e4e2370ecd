SELECT l.line_id, m.invoice_line_id, m.invoice_id, m.invoice_date, m.quantity, m.amount, list_price, cogs_account,
       coalesce(total_cost, 0)::DECIMAL(18,4) AS cost,
       CASE WHEN p.product_category IN ('SUPPORT', 'SUBSCRIPTION', 'SOFTWARE', 'PROFESSIONAL SERVICE')
            THEN 'S_' || p.product_category
       END AS service_class
FROM order_lines l
JOIN line_list_price USING (line_id)
JOIN line_ledger_accounts USING (line_id)
JOIN line_unit_cost USING (line_id)
JOIN invoice_lines m ON m.order_line_id = l.line_id AND m.trx_class = 'CM' AND m.line_type = 'LINE'
                    AND m.trx_type <> 'SPR Claim CM'
LEFT JOIN products p ON p.item_id = l.item_id
WHERE l.line_category = 'RETURN' AND l.status = 'CLOSED' AND l.queue_flag IN ('R', 'E')
  AND l.return_of_line_id IS NULL
QUALIFY row_number() OVER (PARTITION BY l.line_id ORDER BY m.invoice_line_id) = 1
