WITH parents AS (
    SELECT l.*
    FROM order_lines l
    JOIN line_readiness r ON r.line_id = l.line_id AND r.new_flag = 'R'
    WHERE upper(l.order_type) IN (SELECT upper(lookup_code) FROM live_lookups WHERE lookup_type = 'EXTRACT_TYPE')
), batches AS (
    SELECT batch_id, min(line_id) AS parent_id,
           row_number() OVER (PARTITION BY min(line_id) ORDER BY batch_id) AS batch_rank
    FROM order_units
    WHERE parent_flag = 'Y' AND line_id IN (SELECT line_id FROM parents)
    GROUP BY batch_id
), judged AS (
    SELECT b.*, p.quantity AS parent_quantity,
           CASE WHEN p.status = 'CANCELLED' THEN 'CANCELLED'
                WHEN b.batch_rank <= p.quantity THEN 'CLOSED'
                ELSE 'BACKORDER'
           END AS outcome
    FROM batches b
    JOIN parents p ON p.line_id = b.parent_id
)
SELECT u.unit_row_id, u.batch_id, outcome AS status,
       CASE WHEN outcome = 'CLOSED' THEN s.serial_number END AS serial_number,
       CASE WHEN outcome = 'CLOSED' THEN s.contract_number END AS contract_number,
       CASE WHEN outcome = 'CLOSED' AND t.service_class IS NOT NULL THEN s.start_date ELSE u.rule_start
       END AS rule_start,
       CASE WHEN outcome = 'CLOSED' AND t.service_class IS NOT NULL THEN s.end_date ELSE u.rule_end END AS rule_end,
       CASE WHEN outcome = 'CLOSED' THEN l.shipped_at::DATE END AS ship_date,
       coalesce(CASE WHEN outcome = 'CLOSED' AND u.non_serial_flag = 'Y' THEN round(l.unit_price * l.quantity, 2)
                     WHEN outcome = 'CLOSED' THEN round(l.unit_price, 2)
                END, u.ext_price)::DECIMAL(18,2) AS ext_price,
       CASE WHEN outcome = 'CLOSED' AND u.non_serial_flag = 'Y' THEN c.unit_cost * parent_quantity
            WHEN outcome <> 'CANCELLED' THEN c.unit_cost
       END::DECIMAL(18,2) AS cost
FROM order_units u
JOIN judged j ON j.batch_id = u.batch_id
LEFT JOIN serial_contract_list s ON s.line_id = j.parent_id AND s.unit_rank = j.batch_rank
LEFT JOIN order_lines l ON l.line_id = u.line_id
LEFT JOIN line_service_terms t ON t.line_id = u.line_id
LEFT JOIN line_unit_cost c ON c.line_id = u.line_id
