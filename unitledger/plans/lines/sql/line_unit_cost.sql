WITH issued AS (
    SELECT l.line_id, l.top_model_line_id, sum(m.unit_cost::DECIMAL(28,4) * abs(m.quantity)) AS cost
    FROM order_lines l
    JOIN stock_moves m ON m.line_id = l.line_id AND m.item_id = l.item_id AND m.warehouse = l.warehouse
    WHERE m.source_code = 'ORDER ENTRY'
    GROUP BY ALL
), based AS (
    SELECT l.line_id, l.quantity, p.fifo_cost,
           CASE WHEN l.line_category = 'RETURN' THEN 'RETURN'
                WHEN p.item_type = 'PTO' AND p.item_number LIKE 'TKN%' THEN 'KIT'
                WHEN l.ato_flag = 'Y' THEN 'FIFO'
                ELSE 'ISSUE'
           END AS cost_basis
    FROM order_lines l
    LEFT JOIN products p ON p.item_id = l.item_id
), totalled AS (
    SELECT *, CASE cost_basis
        WHEN 'RETURN' THEN (SELECT m.unit_cost * m.quantity FROM stock_moves m
                            WHERE m.source_code = 'RMA' AND m.line_id = b.line_id ORDER BY m.move_id LIMIT 1)
        WHEN 'KIT' THEN (SELECT sum(cost) FROM issued i WHERE i.top_model_line_id = b.line_id)
        WHEN 'FIFO' THEN coalesce(fifo_cost, 0)
        ELSE (SELECT cost FROM issued i WHERE i.line_id = b.line_id)
    END::DECIMAL(18,4) AS total_cost
    FROM based b
)
-- Decimal division would go through floating point, so the quotient is taken in whole numbers.
SELECT line_id, cost_basis, total_cost,
       round(((total_cost * 10000)::BIGINT // nullif(quantity, 0)) * 0.0001, 2)::DECIMAL(18,2) AS unit_cost
FROM totalled
