WITH sales AS (
    SELECT u.unit_row_id, min(r.sale_date) AS first_sale
    FROM order_units u
    JOIN resale_lines r
        ON r.link_ref = CASE WHEN r.item_number = 'COTERM' THEN u.po_number ELSE u.batch_id::VARCHAR END
    WHERE r.status IN ('PROCESSED', 'CLOSED') AND r.quantity > 0
    GROUP BY u.unit_row_id
), units AS (
    SELECT u.*, p.product_category, l.currency, s.first_sale,
           CASE WHEN u.return_invoice_id IS NOT NULL THEN 'RETURNED'
                WHEN s.unit_row_id IS NOT NULL THEN 'RESOLD'
                ELSE 'DEFERRED'
           END AS state
    FROM order_units u
    LEFT JOIN sales s ON s.unit_row_id = u.unit_row_id
    LEFT JOIN products p ON p.item_id = u.item_id
    LEFT JOIN order_lines l ON l.line_id = u.line_id
    WHERE u.status = 'CLOSED' AND u.channel_flag = 'P'
)
SELECT account_id, product_category, currency, state,
       CASE WHEN state = 'RESOLD' THEN date_trunc('month', first_sale)::DATE END AS month_start,
       count(*) AS unit_rows, coalesce(sum(ext_price), 0)::DECIMAL(28,2) AS revenue,
       coalesce(sum(cost_amount), 0)::DECIMAL(28,4) AS cost
FROM units
GROUP BY ALL
