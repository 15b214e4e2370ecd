SELECT order_number, count(*) AS waiting_lines, min(queued_at) AS first_queued_at, 'ALL' AS run_mode
FROM order_lines
WHERE queue_flag IN ('R', 'E', 'NR') AND queued_at::DATE BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
GROUP BY order_number
ORDER BY order_number
LIMIT 499
