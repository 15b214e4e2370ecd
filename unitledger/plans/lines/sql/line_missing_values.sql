WITH labelled AS (
    SELECT l.line_id, list_filter([
        CASE WHEN p.product_family IS NULL THEN 'Product Family' END,
        CASE WHEN p.product_category IS NULL THEN 'Product Category' END,
        CASE WHEN p.product_line IS NULL THEN 'Product Line' END,
        CASE WHEN p.product_class IS NULL THEN 'Product Class' END,
        CASE WHEN p.product_group IS NULL THEN 'Product Group' END,
        CASE WHEN l.price_list IS NULL THEN 'Price List' END,
        CASE WHEN o.attribute1 IS NULL THEN 'Revenue COGS' END,
        CASE WHEN o.attribute2 IS NULL THEN 'Unearned COGS' END,
        CASE WHEN w.attribute1 IS NULL THEN 'Deferred COGS' END,
        CASE WHEN price.list_price IS NULL OR price.list_price = 0 THEN 'Unit List Price' END,
        CASE WHEN c.region IS NULL THEN 'Region' END,
        CASE WHEN l.line_kind IN ('INCLUDED', 'SERVICE') AND l.uom IN ('YR', 'MTH')
              AND (t.rule_start IS NULL OR t.rule_end IS NULL) AND s.lookup_code IS NULL
             THEN 'Service Information' END
    ], lambda label: label IS NOT NULL) AS labels
    FROM order_lines l
    JOIN line_list_price price ON price.line_id = l.line_id
    JOIN line_customer_profile c ON c.line_id = l.line_id
    JOIN line_service_terms t ON t.line_id = l.line_id
    LEFT JOIN products p ON p.item_id = l.item_id
    LEFT JOIN lookup_values o ON o.lookup_type = 'ORDER_TYPE' AND o.lookup_code = l.order_type
    LEFT JOIN lookup_values w ON w.lookup_type = 'WAREHOUSE' AND w.lookup_code = l.warehouse
    LEFT JOIN live_lookups s ON s.lookup_type = 'SKIP_ORDER' AND s.lookup_code = l.order_number::VARCHAR
    WHERE l.line_category = 'ORDER'
)
SELECT line_id, ':=:' || array_to_string(labels, ':=:') AS missing, len(labels)::INTEGER AS missing_count
FROM labelled
WHERE len(labels) > 0
