SELECT invoice_line_id, invoice_id, 'CM' AS queue_type, 'CREATED' AS queue_status, 'N' AS queue_flag
FROM invoice_lines i
WHERE i.queue_flag IS NULL AND line_type = 'LINE' AND claim_program = 'SPR'
  AND claim_unit_ref IS NOT NULL AND claim_doc NOT LIKE 'INV%'
  AND trx_type IN (SELECT lookup_code FROM live_lookups WHERE lookup_type = 'CLAIM_TRX_TYPE')
