WITH members AS (
    SELECT p.line_id AS parent_id, m.line_id AS member_id
    FROM order_lines p
    JOIN order_lines m ON m.order_number = p.order_number
    WHERE m.top_model_line_id = p.line_id
       OR m.link_to_line_id = p.line_id AND m.ordered_item NOT LIKE '%WARRANTY%'
)
SELECT p.line_id AS parent_line_id, c.line_id AS child_line_id, p.order_number,
       CASE WHEN c.top_model_line_id = p.line_id THEN 'MODEL'
            WHEN c.link_to_line_id = p.line_id THEN 'LINK'
            WHEN c.service_ref_type = 'ORDER' AND c.service_ref_line_id = p.line_id THEN 'SERVICE'
            WHEN c.service_ref_type = 'ORDER' AND m.member_id IS NOT NULL THEN 'MEMBER_SERVICE'
       END AS relation
FROM order_lines p
JOIN order_lines c ON c.order_number = p.order_number AND c.line_id <> p.line_id
LEFT JOIN members m ON m.parent_id = p.line_id AND m.member_id = c.service_ref_line_id
WHERE p.link_to_line_id IS NULL AND c.ordered_item NOT LIKE '%WARRANTY%' AND relation IS NOT NULL
