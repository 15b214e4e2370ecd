SELECT l.line_id,
       CASE WHEN c.line_source = 'AUTO REGISTERED' OR t.rule_start IS NULL OR t.service_class = 'E_SUPPORT' THEN 0
            WHEN t.service_class IN ('S_SUPPORT', 'S_SUBSCRIPTION') THEN r.number1
            WHEN t.service_class = 'E_SUBSCRIPTION' AND l.auto_start_text IS NOT NULL THEN
                CASE WHEN automatic.day IS NULL THEN 0
                     WHEN l.service_start IS NULL AND l.alt_start_text IS NOT NULL AND typed.day IS NULL THEN 0
                     ELSE automatic.day - coalesce(l.service_start, typed.day)
                END
            WHEN t.service_class = 'E_SUBSCRIPTION' THEN
                CASE WHEN g.lookup_code IS NOT NULL THEN coalesce(g.number1, 0) END
            WHEN p.product_line IN ('TIME BASED SOFTWARE (REG)', 'SAAS SOFTWARE', 'REGISTERABLE PROFESSIONAL SERVICES')
                THEN r.number1
            ELSE 0
       END::INTEGER AS grace_days
FROM order_lines l
JOIN line_service_terms t ON t.line_id = l.line_id
JOIN line_classification c ON c.line_id = l.line_id
LEFT JOIN products p ON p.item_id = l.item_id
LEFT JOIN customer_sites b ON b.site_use_id = l.bill_site_id AND b.site_use_code = 'BILL_TO'
LEFT JOIN live_lookups r ON r.lookup_type = 'REGION' AND r.lookup_code = b.country
LEFT JOIN lookup_values g ON g.lookup_type = 'EMBEDDED_GRACE' AND g.lookup_code = l.order_type || '|' || b.sales_area
LEFT JOIN text_dates automatic ON automatic.text = upper(l.auto_start_text)
LEFT JOIN text_dates typed ON typed.text = upper(l.alt_start_text)
