SELECT l.line_id, l.quantity,
       count(DISTINCT u.batch_id) FILTER (u.status IS NULL OR u.status <> 'BACKORDER') AS live_batches,
       CASE WHEN l.quantity <> live_batches THEN 'Y' ELSE 'N' END AS changed_flag
FROM order_lines l
JOIN order_units u ON u.line_id = l.line_id
GROUP BY l.line_id, l.quantity
