WITH files AS (
    SELECT file_name,
           (SELECT CASE WHEN count(DISTINCT meaning) = 1 THEN min(meaning) END FROM lookup_values
            WHERE lookup_type = 'POS_PARTNER' AND contains(upper(file_name), lookup_code)) AS layout
    FROM (SELECT DISTINCT file_name FROM pos_file_load)
), named AS (
    SELECT l.record_id, map(list(p.lookup_code), list(l.fields[p.number1])) AS field
    FROM pos_file_load l
    JOIN files f ON f.file_name = l.file_name
    JOIN lookup_values p ON p.lookup_type = f.layout AND p.number1 >= 1
    GROUP BY l.record_id
)
SELECT record_id, file_name, layout,
       field['DATE_INVOICED'] AS date_invoiced, field['DATE_SHIPPED'] AS date_shipped,
       field['INVOICE_NUMBER'] AS invoice_number, field['DISTI_CUST_NUMBER'] AS disti_cust_number,
       field['PO_NUMBER'] AS po_number, field['ITEM_NUMBER'] AS item_number,
       field['SERIAL_NUMBER'] AS serial_number, field['QUANTITY'] AS quantity,
       field['SELLING_PRICE'] AS selling_price, field['EXT_POS_AMT'] AS ext_pos_amt,
       field['RESELLER_NAME'] AS reseller_name, field['END_CUST_NAME'] AS end_cust_name
FROM pos_file_load
JOIN files USING (file_name)
LEFT JOIN named USING (record_id)
WHERE well_formed
