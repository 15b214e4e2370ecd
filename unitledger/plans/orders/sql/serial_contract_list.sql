WITH ready AS (
    SELECT l.line_id, l.order_number, r.service_line_id
    FROM order_lines l
    JOIN line_readiness r ON r.line_id = l.line_id AND r.new_flag = 'R'
    WHERE l.status = 'CLOSED'
      AND l.order_number::VARCHAR NOT IN (SELECT lookup_code FROM live_lookups WHERE lookup_type = 'SKIP_ORDER')
), covered AS (
    SELECT r.line_id, b.record_id, b.serial_number, b.contract_number, b.start_date, b.end_date, t.letter_date,
           t.letter_date IS NOT NULL AND NOT c.keeps_dates AND coalesce(s.service_class, '') NOT LIKE 'E%' AS moves
    FROM ready r
    JOIN install_base b ON b.service_line_id = r.service_line_id
    JOIN service_letter_status t ON t.order_number = r.order_number
    JOIN line_classification c ON c.line_id = r.line_id
    JOIN line_service_terms s ON s.line_id = r.service_line_id
    WHERE b.contract_status IN ('ACTIVE', 'SIGNED', 'EXPIRED') AND b.cover_status IN ('ACTIVE', 'SIGNED', 'EXPIRED')
), serialized AS (
    SELECT line_id, top_model_line_id FROM order_lines JOIN products USING (item_id) WHERE serial_control <> 1
), carriers AS (
    SELECT r.line_id,
           least((SELECT s.line_id FROM serialized s WHERE s.line_id = r.line_id),
                 (SELECT min(s.line_id) FROM serialized s WHERE s.top_model_line_id = r.line_id)) AS carrier_id
    FROM ready r
    WHERE r.service_line_id IS NULL
)
SELECT line_id,
       row_number() OVER (PARTITION BY line_id
                          ORDER BY contract_number NULLS LAST, serial_number NULLS LAST, record_id)::INTEGER
           AS unit_rank,
       serial_number, contract_number,
       CASE WHEN moves THEN letter_date ELSE c.start_date END AS start_date,
       CASE WHEN moves THEN c.end_date + (letter_date - c.start_date)::INTEGER ELSE c.end_date END AS end_date
FROM covered c
UNION ALL
SELECT c.line_id, s.serial_rank, s.serial_number, NULL, NULL, NULL
FROM carriers c
JOIN shipped_serials s ON s.line_id = c.carrier_id
