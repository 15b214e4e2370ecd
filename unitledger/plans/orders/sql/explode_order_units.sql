WITH members AS (
    SELECT line_id AS parent_line_id, line_id, 'Y' AS parent_flag FROM exploded_parents
    UNION ALL
    SELECT parent_line_id, child_line_id, 'N'
    FROM line_children
    JOIN exploded_parents ON line_id = parent_line_id AND NOT token_kit
), batches AS (
    SELECT *, unnest(generate_series(1, CASE WHEN non_serial THEN 1 ELSE quantity END))::INTEGER AS batch_no,
           CASE WHEN non_serial THEN quantity ELSE 1 END AS batch_quantity
    FROM exploded_parents
), last_stored AS (
    SELECT greatest(max(batch_id), 0) AS batch_id FROM order_units
), taken AS (
    SELECT batch_id FROM last_stored
    UNION
    SELECT try_cast(claim_unit_ref AS BIGINT) AS claimed FROM invoice_lines
    WHERE claim_program = 'SPR' AND regexp_full_match(claim_unit_ref, '[1-9][0-9]*') AND claimed > (FROM last_stored)
), gaps AS (
    SELECT batch_id FROM taken
    QUALIFY coalesce(lead(batch_id) OVER (ORDER BY batch_id) - batch_id > (SELECT count(*) FROM batches), true)
)
SELECT m.parent_line_id, b.batch_no, m.line_id, m.parent_flag, b.batch_quantity AS quantity,
       (e.sell_price * b.batch_quantity)::DECIMAL(18,2) AS ext_price,
       CASE WHEN m.parent_flag = 'N' OR NOT b.not_for_resale THEN e.list_price * b.batch_quantity
       END::DECIMAL(18,2) AS ext_list_price,
       (SELECT greatest(max(unit_row_id), 0) FROM order_units)
           + row_number() OVER (ORDER BY m.parent_line_id, m.parent_flag DESC, m.line_id, b.batch_no) AS unit_row_id,
       (SELECT min(batch_id) FROM gaps)
           + dense_rank() OVER (ORDER BY m.parent_line_id, b.batch_no) AS batch_id
FROM members m
JOIN batches b ON b.line_id = m.parent_line_id
JOIN order_line_enriched e ON e.line_id = m.line_id
