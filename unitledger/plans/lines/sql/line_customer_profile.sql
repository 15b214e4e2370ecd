SELECT l.line_id, a.party_name AS customer_name, a.account_number AS customer_number, a.customer_class,
       e.party_name AS end_customer_name, e.account_number AS end_customer_number,
       e.state AS end_customer_state, e.postal_code AS end_customer_postal_code,
       b.country AS bill_country, b.state AS bill_state, b.territory AS bill_territory,
       b.sales_area AS bill_sales_area,
       s.country AS ship_country, s.state AS ship_state, s.territory AS ship_territory,
       s.sales_area AS ship_sales_area,
       r.meaning AS region,
       CASE WHEN b.prepay_flag IN ('Y', 'y') THEN 'Y' ELSE 'N' END AS prepay_flag,
       coalesce(t.number1, 0) AS payment_days
FROM order_lines l
LEFT JOIN accounts a ON a.account_id = l.account_id
LEFT JOIN accounts e ON e.account_id = l.end_account_id
LEFT JOIN customer_sites b ON b.site_use_id = l.bill_site_id AND b.site_use_code = 'BILL_TO'
LEFT JOIN customer_sites s ON s.site_use_id = l.ship_site_id AND s.site_use_code = 'SHIP_TO'
LEFT JOIN live_lookups r ON r.lookup_type = 'REGION' AND r.lookup_code = b.country
LEFT JOIN lookup_values t ON t.lookup_type = 'TERM' AND t.lookup_code = l.payment_term
