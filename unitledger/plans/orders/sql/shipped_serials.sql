SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY serial_number)::INTEGER AS serial_rank
FROM (
    SELECT DISTINCT l.line_id, b.serial_number, l.item_id
    FROM order_lines l
    JOIN stock_moves m ON m.line_id = l.line_id AND m.source_code = 'ORDER ENTRY'
    JOIN install_base b ON b.item_id = l.item_id AND b.serial_number BETWEEN m.from_serial AND m.to_serial
)
