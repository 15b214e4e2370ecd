-- Validated unit rows with everything that was sent for them.
SELECT v.*, r.batch_number, m.file_name, r.loaded_by, m.invoice_number, p.date_invoiced, p.date_shipped,
       m.item_number, m.po_number, s.serial_number, s.quantity, p.selling_price, m.reseller_name, m.end_cust_name
FROM pos_validate v
JOIN pos_split s ON s.record_id = v.record_id AND s.split_no = v.split_no
JOIN pos_parse p ON p.record_id = v.record_id
JOIN pos_column_map m ON m.record_id = v.record_id
JOIN pos_rows r ON r.record_id = v.record_id
