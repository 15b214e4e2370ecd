SELECT record_id, split_no, batch_number, file_name, loaded_by, invoice_number, date_invoiced, item_number,
       serial_number, quantity, selling_price, reseller_name, end_cust_name, reason
FROM pos_validated_rows
WHERE status = 'E'
