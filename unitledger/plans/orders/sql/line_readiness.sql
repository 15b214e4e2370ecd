WITH due AS (
    SELECT l.*,
           (SELECT min(s.line_id) FROM order_lines s JOIN products p ON p.item_id = s.item_id
            WHERE s.order_number = l.order_number AND p.contract_item_type = 'SERVICE'
              AND s.ordered_item NOT LIKE '%WARRANTY%'
              AND (s.line_id = l.line_id OR s.top_model_line_id = l.line_id
                   OR s.service_ref_type = 'ORDER' AND s.service_ref_line_id = l.line_id)) AS service_line_id
    FROM order_lines l
    WHERE l.line_category = 'ORDER' AND l.queue_flag IN ('R', 'NR') AND l.status IN ('CLOSED', 'CANCELLED')
), judged AS (
    SELECT d.line_id, d.service_line_id,
           CASE WHEN d.status = 'CANCELLED' OR k.lookup_code IS NOT NULL THEN NULL
                WHEN t.letter_required AND t.letter_date IS NULL THEN 'LETTER'
                WHEN s.line_id IS NOT NULL AND (s.quantity IS NULL OR s.quantity <> (
                    SELECT count(*) FROM install_base b
                    WHERE b.service_line_id = s.line_id AND b.contract_status IN ('ACTIVE', 'SIGNED', 'EXPIRED')))
                    THEN 'CONTRACTS'
                WHEN NOT EXISTS (SELECT 1 FROM invoice_lines i WHERE i.order_line_id = d.line_id) THEN 'INVOICE'
           END AS waiting_for
    FROM due d
    JOIN service_letter_status t ON t.order_number = d.order_number
    LEFT JOIN order_lines s ON s.line_id = d.service_line_id
    LEFT JOIN live_lookups k ON k.lookup_type = 'SKIP_ORDER' AND k.lookup_code = d.order_number::VARCHAR
)
SELECT line_id, service_line_id, CASE WHEN waiting_for IS NULL THEN 'R' ELSE 'NR' END AS new_flag, waiting_for
FROM judged
