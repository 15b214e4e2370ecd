SELECT v.line_id,
       CASE WHEN v.new_flag = 'E' THEN 'FAILED' WHEN count(u.line_id) > 0 THEN 'EXPLODED' ELSE 'SKIPPED' END AS outcome,
       count(DISTINCT u.batch_id) AS batches, count(u.line_id) AS unit_rows,
       coalesce(sum(u.ext_price), 0)::DECIMAL(28,2) AS amount
FROM validate_order_lines v
LEFT JOIN explode_order_units u ON u.parent_line_id = v.line_id
GROUP BY v.line_id, v.new_flag
