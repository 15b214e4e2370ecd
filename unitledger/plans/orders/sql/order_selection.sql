SELECT order_number, CASE WHEN bool_or(quantity < 300) THEN 'DAY' ELSE 'EVENING' END AS run_window,
       count(*) AS waiting_lines, sum(quantity)::BIGINT AS waiting_quantity, max(quantity) AS largest_quantity
FROM order_lines
WHERE line_category = 'ORDER' AND queue_flag IN ('R', 'NR') AND quantity < 100000000
GROUP BY order_number
