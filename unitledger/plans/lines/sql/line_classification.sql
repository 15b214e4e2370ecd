WITH classed AS (
    SELECT l.line_id, l.order_source, p.product_line, a.account_id IS NOT NULL AS account_exists,
           l.order_source = 'Renew with Quote' AND l.auto_register_flag = 'Y' AS auto_registered,
           CASE WHEN l.order_source IS NULL THEN NULL
                WHEN l.stocking_flag = 'N' OR l.stocking_flag IS NULL THEN 'DROP SHIP'
                WHEN l.order_source = 'Co-Term with Quote' THEN 'COTERM'
                WHEN l.order_source = 'Online Renewals' THEN 'ONLINERENWAL'
                WHEN auto_registered THEN 'AUTO REGISTERED'
           END AS order_class,
           CASE WHEN l.order_source = 'Co-Term with Quote' THEN 'COTERM'
                WHEN auto_registered THEN 'AUTO REGISTERED'
           END AS line_source,
           coalesce(upper(a.sales_channel) = 'CHANNEL_PARTNER', false) AS is_partner
    FROM order_lines l
    LEFT JOIN accounts a ON a.account_id = l.account_id
    LEFT JOIN products p ON p.item_id = l.item_id
)
SELECT line_id, order_class, line_source,
       coalesce(line_source IS NOT NULL OR order_source = 'Online Renewals', false) AS keeps_dates,
       is_partner,
       CASE WHEN NOT is_partner OR order_class IN ('DROP SHIP', 'COTERM', 'AUTO REGISTERED') THEN 'N' ELSE 'P'
       END AS channel_flag,
       account_exists AND NOT is_partner AND n.lookup_code IS NOT NULL AS non_serial
FROM classed
LEFT JOIN live_lookups n ON n.lookup_type = 'NON_SERIAL' AND n.lookup_code = product_line
