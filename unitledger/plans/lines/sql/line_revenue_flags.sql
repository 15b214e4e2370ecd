SELECT l.line_id,
       CASE WHEN p.fair_value_basis = 'BESP' THEN 'N' ELSE 'Y' END AS software_rule_flag,
       CASE WHEN upper(p.fair_value_basis) = 'BESP OR VSOE' THEN 'Y' ELSE 'N' END AS dual_basis_flag,
       CASE WHEN p.product_line = 'NON-ALLOCATED ITEMS' THEN 'N' ELSE 'Y' END AS allocation_flag,
       CASE WHEN p.product_category IN ('SUPPORT', 'SUBSCRIPTION', 'SERVICE BUNDLE') THEN 'Y' ELSE 'N'
       END AS support_flag,
       CASE WHEN p.product_line IN ('REGISTERABLE PROFESSIONAL SERVICES', 'SOW PROFESSIONAL SERVICES',
                                    'TIME BASED SOFTWARE (REG)', 'TIME BASED SOFTWARE (NONREG)',
                                    'HARDWARE PCS', 'SOFTWARE PCS', 'TRAINING') THEN 'Y' ELSE 'N'
       END AS undelivered_flag,
       CASE WHEN t.service_class = 'E_SUPPORT' THEN i.number1 END AS implied_days,
       CASE WHEN t.service_class = 'E_SUPPORT' AND c.is_partner THEN
           (SELECT number1 FROM live_lookups WHERE lookup_type = 'IMPLIED_SUPPORT' AND lookup_code = 'LAG')
       END AS lag_days
FROM order_lines l
JOIN line_service_terms t ON t.line_id = l.line_id
JOIN line_classification c ON c.line_id = l.line_id
LEFT JOIN products p ON p.item_id = l.item_id
LEFT JOIN customer_sites b ON b.site_use_id = l.bill_site_id AND b.site_use_code = 'BILL_TO'
LEFT JOIN live_lookups i ON i.lookup_type = 'IMPLIED_SUPPORT'
                        AND i.lookup_code = CASE WHEN b.country IN ('US', 'CA') THEN 'US_CA' ELSE 'OTHER' END
