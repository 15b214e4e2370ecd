SELECT l.line_id, l.order_number, l.quantity, l.special_price_number, p.item_number,
       p.product_line, p.product_category, p.product_family, p.product_class, p.product_group,
       l.booked_at::DATE AS book_date, l.shipped_at::DATE AS ship_date,
       round(l.unit_price, 2)::DECIMAL(18,2) AS sell_price,
       CASE WHEN l.status = 'CANCELLED' THEN 'Y' ELSE 'N' END AS cancelled_flag,
       list_price, unit_cost, ledger_rate, reporting_rate, rule_start, rule_end, service_class,
       order_class, line_source, customer_name, end_customer_name, region, payment_days,
       revenue_account, cogs_account, deferred_account, deferred_cogs_account
FROM order_lines l
JOIN products p USING (item_id)
JOIN line_list_price USING (line_id)
JOIN line_unit_cost USING (line_id)
JOIN line_exchange_rates USING (line_id)
JOIN line_service_terms USING (line_id)
JOIN line_classification USING (line_id)
JOIN line_customer_profile USING (line_id)
JOIN line_ledger_accounts USING (line_id)
WHERE l.booked_flag = 'Y' AND l.line_category <> 'RETURN'
  AND l.account_id IN (SELECT account_id FROM customer_sites)
  AND l.bill_site_id IN (SELECT site_use_id FROM customer_sites WHERE site_use_code = 'BILL_TO')
  AND l.ship_site_id IN (SELECT site_use_id FROM customer_sites WHERE site_use_code = 'SHIP_TO')
