WITH RECURSIVE pointers AS (
    SELECT l.line_id, p.line_id AS parent_id
    FROM order_lines l
    LEFT JOIN order_lines p
      ON p.order_number = l.order_number AND p.line_id <> l.line_id
     AND p.line_id = coalesce(l.link_to_line_id,
                              CASE WHEN l.service_ref_type = 'ORDER' THEN l.service_ref_line_id END,
                              l.top_model_line_id)
), descent AS (
    SELECT line_id, line_id AS root_line_id, 0 AS depth FROM pointers WHERE parent_id IS NULL
    UNION ALL
    SELECT p.line_id, d.root_line_id, d.depth + 1 FROM pointers p JOIN descent d ON d.line_id = p.parent_id
)
SELECT l.line_id, d.root_line_id, d.depth, d.line_id IS NULL AS in_circle,
       coalesce(d.depth > 0 AND l.ordered_item NOT LIKE '%WARRANTY%' AND c.relation IS NULL, false) AS missed
FROM order_lines l
LEFT JOIN descent d ON d.line_id = l.line_id
LEFT JOIN line_children c ON c.child_line_id = l.line_id AND c.parent_line_id = d.root_line_id
