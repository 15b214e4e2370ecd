WITH parents AS (
    SELECT * FROM order_lines WHERE queue_flag = 'P' AND status = 'CLOSED' AND link_to_line_id IS NULL
), covered AS (
    SELECT child_line_id AS line_id FROM line_children WHERE parent_line_id IN (SELECT line_id FROM parents)
    UNION
    SELECT line_id FROM parents WHERE top_model_line_id = line_id AND ordered_item NOT LIKE '%WARRANTY%'
)
SELECT unit_row_id, line_id, cost_amount AS old_cost, unit_cost AS new_cost,
       cost_amount IS DISTINCT FROM unit_cost AS changed
FROM order_units
JOIN covered USING (line_id)
JOIN order_line_enriched USING (line_id)
