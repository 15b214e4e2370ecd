WITH labelled AS (
    SELECT l.line_id, p.item_number, concat(
        CASE WHEN p.product_family IS NULL THEN ':=:Product Family' END,
        CASE WHEN p.product_category IS NULL THEN ':=:Product Category' END,
        CASE WHEN p.product_line IS NULL THEN ':=:Product Line' END,
        CASE WHEN p.product_class IS NULL THEN ':=:Product Class' END,
        CASE WHEN p.product_group IS NULL THEN ':=:Product Group' END,
        CASE WHEN list_price IS NULL THEN ':=:Unit List Price' END,
        CASE WHEN region IS NULL THEN ':=:Region' END) AS labels
    FROM order_lines l
    JOIN line_list_price USING (line_id)
    JOIN line_customer_profile USING (line_id)
    LEFT JOIN products p USING (item_id)
    WHERE l.line_category = 'RETURN' AND l.status = 'CLOSED' AND l.queue_flag IN ('R', 'E')
      AND l.return_of_line_id IS NULL
)
SELECT line_id, CASE WHEN labels = '' THEN 'R' ELSE 'E' END AS new_flag,
       CASE WHEN labels <> '' THEN concat(labels, ' missing for Return Order Line :=>', item_number, chr(13))
       END AS error_message
FROM labelled
