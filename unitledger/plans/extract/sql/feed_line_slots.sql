WITH slots AS (
    SELECT l.line_id, c.region AS attribute1,
           bill_territory AS attribute2, bill_sales_area AS attribute3, bill_state AS attribute4,
           ship_territory AS attribute5, ship_sales_area AS attribute6, ship_state AS attribute7,
           end_customer_name AS attribute8, end_customer_number AS attribute9, end_customer_state AS attribute10,
           end_customer_postal_code AS attribute11, r.element_type AS attribute12, r.small_office_type AS attribute13,
           r.reporting_family AS attribute14, p.product_group AS attribute15, shipping_terms AS attribute16,
           order_status AS attribute17,
           IF(l.top_model_line_id = l.line_id, '1', replace(sort_order, '0', '')) AS attribute24,
           IF(k.line_source = 'COTERM', 'Y', 'N') AS attribute28,
           (SELECT IF(count(*) = 1, min(offer.opportunity), NULL) FROM unnest(d.adjustments) AS offers(offer)
            WHERE offer.context = 'SPR') AS attribute31,
           l.special_price_number AS attribute34, c.prepay_flag AS attribute35, f.lag_days AS attribute36,
           k.channel_flag AS attribute37, 'ERP' AS attribute38, c.customer_class AS attribute39,
           l.link_to_line_id AS attribute41, f.dual_basis_flag AS attribute43, s.service_class AS attribute44,
           p.product_family AS attribute46, k.order_class AS attribute47, k.line_source AS attribute52,
           c.payment_days AS number1, g.grace_days AS number3, cash.priority AS number4, f.implied_days AS number5,
           s.duration_days AS number6
    FROM order_lines l
    LEFT JOIN line_customer_profile c ON c.line_id = l.line_id
    LEFT JOIN line_classification k ON k.line_id = l.line_id
    LEFT JOIN line_revenue_flags f ON f.line_id = l.line_id
    LEFT JOIN line_service_terms s ON s.line_id = l.line_id
    LEFT JOIN line_grace_days g ON g.line_id = l.line_id
    LEFT JOIN line_details d ON d.line_id = l.line_id
    LEFT JOIN products p ON p.item_id = l.item_id
    LEFT JOIN feed_settings r ON r.setting_type = 'REPORTING' AND r.setting_code = p.item_number
    LEFT JOIN feed_settings cash ON cash.setting_type = 'CASH_PRIORITY' AND cash.setting_code = p.product_class
), accounts AS (
    SELECT setting_code, nullif(account, '') AS account FROM feed_settings WHERE setting_type = 'LONG_TERM_ACCOUNT'
)
SELECT line_id AS sales_order_line_id,
       nullif(COLUMNS('attribute.*')::VARCHAR, '') AS '\0',
       COLUMNS('number.*')::BIGINT AS '\0',
       (SELECT account FROM accounts WHERE setting_code = 'REVENUE') AS lt_deferred_account,
       (SELECT account FROM accounts WHERE setting_code = 'COST') AS lt_dcogs_account
FROM slots
