WITH stock AS (
    SELECT 'R' AS source, u.unit_row_id AS source_id, u.account_id, i.invoice_line_id, u.batch_id::VARCHAR AS unit_ref,
           u.item_id, u.po_number, u.serial_number, i.invoice_number, i.invoice_date, u.quantity,
           u.unit_price AS net_price, u.cost_amount
    FROM order_units u
    JOIN invoice_lines i ON i.order_number = u.order_number AND i.order_line_id = u.line_id AND i.line_type = 'LINE'
    WHERE u.status = 'CLOSED' AND u.parent_flag = 'Y' AND u.channel_flag = 'P'
      AND u.batch_id NOT IN (SELECT batch_id FROM credited_batches)
    UNION ALL
    SELECT 'H', m.move_id, a.account_id, NULL, m.stock_ref || '-H', m.item_id, m.po_number, m.from_serial,
           m.invoice_number, m.moved_at::DATE, m.quantity,
           CASE WHEN regexp_full_match(m.price_text, '-?\d+(\.\d+)?') THEN try_cast(m.price_text AS DECIMAL(18,2)) END,
           NULL
    FROM stock_moves m
    JOIN products p ON p.item_id = m.item_id
    JOIN accounts a ON a.party_id = m.party_id AND a.sales_channel = 'CHANNEL_PARTNER'
    WHERE m.source_code = 'MA'
)
SELECT * EXCLUDE (cost_amount), (net_price * quantity)::DECIMAL(18,2) AS ext_net_price,
       round(cost_amount * quantity, 2)::DECIMAL(18,2) AS ext_cost
FROM stock s
WHERE NOT EXISTS (SELECT 1 FROM resale_lines r WHERE r.link_ref = s.unit_ref AND r.quantity > 0)
  AND NOT EXISTS (SELECT 1 FROM resale_lines r
                  WHERE r.link_ref = s.po_number AND r.item_number = 'COTERM' AND r.link_doc IS NULL)
