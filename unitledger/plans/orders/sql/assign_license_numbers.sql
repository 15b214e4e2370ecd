WITH units AS (
    SELECT u.unit_row_id, u.line_id,
           row_number() OVER (PARTITION BY u.line_id ORDER BY u.unit_row_id)::INTEGER AS unit_rank
    FROM order_units u
    JOIN order_lines l ON l.line_id = u.line_id
    JOIN products p ON p.item_id = l.item_id AND p.product_category = 'SOFTWARE'
), instances AS (
    SELECT sold_line_id AS line_id, instance_id, first(license_number ORDER BY record_id) AS license_number,
           row_number() OVER (PARTITION BY sold_line_id ORDER BY instance_id)::INTEGER AS unit_rank
    FROM install_base
    GROUP BY sold_line_id, instance_id
)
SELECT unit_row_id, line_id, unit_rank, instance_id, license_number
FROM units
JOIN instances USING (line_id, unit_rank)
