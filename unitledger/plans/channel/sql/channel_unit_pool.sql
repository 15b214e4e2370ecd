WITH units AS (
    SELECT 'H' AS source, move_id AS source_id, stock_ref || '-H' AS unit_ref, invoice_number AS doc, party_id,
           NULL::BIGINT AS account_id, item_id, from_serial AS serial_number, po_number, moved_at::DATE AS unit_date,
           false AS credited
    FROM stock_moves
    WHERE source_code = 'MA' AND transfer_type = 'IN' AND reason_code = 'ENDINVCONV' AND stock_ref IS NOT NULL
    UNION ALL
    SELECT 'R', unit_row_id, batch_id::VARCHAR, order_number::VARCHAR, NULL, account_id, item_id, serial_number,
           po_number, booked_date, batch_id IN (SELECT batch_id FROM credited_batches)
    FROM order_units
    WHERE status = 'CLOSED' AND parent_flag = 'Y' AND channel_flag = 'P'
), accepted AS (
    SELECT link_ref, quantity FROM resale_lines WHERE status IN ('PROCESSED', 'CLOSED')
)
SELECT * EXCLUDE (credited),
       EXISTS (SELECT 1 FROM accepted WHERE link_ref = unit_ref AND quantity > 0) AS sold,
       EXISTS (SELECT 1 FROM accepted WHERE link_ref = unit_ref AND quantity < 0) AS returned,
       credited
FROM units
