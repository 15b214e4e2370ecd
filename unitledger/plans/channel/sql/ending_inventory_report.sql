SELECT a.party_name AS customer, a.account_number AS customer_number, l.order_type,
       CASE WHEN l.stocking_flag = 'Y' THEN 'N' WHEN l.line_id IS NOT NULL THEN 'Y' END AS drop_ship,
       u.order_number, o.order_ref AS former_order, u.ship_date, s.po_number, s.invoice_number, s.invoice_date,
       p.item_number, s.quantity, s.serial_number, coalesce(u.contract_number, o.contract_number) AS contract_number,
       s.net_price, s.ext_net_price, u.list_price,
       (u.list_price * s.quantity)::DECIMAL(18,2) AS ext_list_price, u.cost_amount AS unit_cost, s.ext_cost,
       l.special_price_number, coalesce(e.party_name, o.end_customer) AS end_customer_name, s.unit_ref
FROM ending_inventory s
LEFT JOIN order_units u ON s.source = 'R' AND u.unit_row_id = s.source_id
LEFT JOIN opening_details o ON s.source = 'H' AND o.move_id = s.source_id
LEFT JOIN order_lines l ON l.line_id = u.line_id
LEFT JOIN accounts a ON a.account_id = s.account_id
LEFT JOIN accounts e ON e.account_id = l.end_account_id
LEFT JOIN products p ON p.item_id = s.item_id
