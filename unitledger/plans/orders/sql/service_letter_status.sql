WITH calling AS (
    SELECT l.order_number
    FROM order_lines l
    JOIN products p ON p.item_id = l.item_id
    JOIN live_lookups t ON t.lookup_type = 'LETTER_ITEM_TYPE' AND t.lookup_code = p.item_type
    LEFT JOIN live_lookups u ON u.lookup_type = 'UNSUPPORTED_SKU' AND u.lookup_code = l.ordered_item
    WHERE (l.top_model_line_id = l.line_id OR l.top_model_line_id IS NULL AND l.link_to_line_id IS NULL)
      AND l.status <> 'CANCELLED' AND u.lookup_code IS NULL
    EXCEPT
    SELECT order_number FROM order_lines WHERE order_source = 'Online Renewals'
)
SELECT o.order_number, c.order_number IS NOT NULL AS letter_required,
       (SELECT max(f.event_at)::DATE FROM inbound_feed f
        WHERE f.kind = 'LETTER' AND f.status = 'Y' AND f.order_number = c.order_number) AS letter_date
FROM (SELECT DISTINCT order_number FROM order_lines) o
LEFT JOIN calling c ON c.order_number = o.order_number
