WITH complaints AS (
    SELECT line_id, concat(missing, ' missing for :=>', ordered_item, chr(13)) AS complaint
    FROM line_missing_values
    JOIN order_lines USING (line_id)
), of_children AS (
    SELECT parent_line_id AS line_id, string_agg(complaint, '' ORDER BY child_line_id) AS complaints
    FROM line_children
    JOIN complaints ON line_id = child_line_id
    GROUP BY parent_line_id
)
SELECT line_id, order_number, queue_flag AS old_flag,
       CASE WHEN coalesce(complaint, c.complaints) IS NULL THEN 'R' ELSE 'E' END AS new_flag,
       coalesce(complaint, c.complaints) AS error_message
FROM order_lines
LEFT JOIN complaints USING (line_id)
LEFT JOIN of_children c USING (line_id)
WHERE queue_flag IN ('R', 'E') AND line_category = 'ORDER'
  AND status IN ('BOOKED', 'CLOSED', 'AWAITING_FULFILLMENT')
  AND line_id NOT IN (SELECT line_id FROM order_units)
  AND upper(order_type) IN (SELECT upper(lookup_code) FROM live_lookups WHERE lookup_type = 'EXTRACT_TYPE')
