WITH covers AS (
    SELECT * FROM dated_covers
    WHERE cover_status IN ('ACTIVE', 'SIGNED')
    QUALIFY row_number() OVER (PARTITION BY service_line_id, service_item_id ORDER BY record_id) = 1
), dated AS (
    SELECT l.line_id, p.product_category,
           bool_or(p.product_category = 'HARDWARE') OVER (PARTITION BY l.order_number, l.line_number) AS embedded,
           CASE WHEN l.line_kind = 'INCLUDED' AND l.uom <> 'EA'
                THEN coalesce(l.service_start, s.day, c.rule_start, c.start_date) ELSE l.service_start
           END AS rule_start,
           CASE WHEN l.line_kind = 'INCLUDED' AND l.uom <> 'EA'
                THEN coalesce(l.service_end, e.day, c.rule_end, c.end_date) ELSE l.service_end
           END AS rule_end
    FROM order_lines l
    LEFT JOIN products p ON p.item_id = l.item_id
    LEFT JOIN covers c ON c.service_line_id = l.line_id AND c.service_item_id = l.item_id
    LEFT JOIN text_dates s ON s.text = upper(l.alt_start_text)
    LEFT JOIN text_dates e ON e.text = upper(l.alt_end_text)
)
SELECT line_id, rule_start, rule_end, (rule_end - rule_start + 1)::INTEGER AS duration_days,
       CASE WHEN rule_start IS NOT NULL THEN concat(CASE WHEN embedded THEN 'E_' ELSE 'S_' END, product_category)
       END AS service_class
FROM dated
