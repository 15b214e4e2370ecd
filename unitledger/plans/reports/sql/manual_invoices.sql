WITH opening_stock AS (
    SELECT * FROM stock_moves
    WHERE source_code = 'MA'
    QUALIFY row_number() OVER (PARTITION BY stock_ref, invoice_number ORDER BY move_id) = 1
)
SELECT i.invoice_line_id,
       CASE WHEN i.origin = 'MANUAL' AND t.lookup_code IS NOT NULL THEN 'MANUAL'
            WHEN i.origin = 'CLAIM' AND i.trx_class = 'CM' AND i.trx_type = 'SPR Claim CM'
             AND i.credited_invoice_id IS NULL AND p.cost_account IS NOT NULL THEN
                CASE WHEN m.move_id IS NOT NULL THEN 'OPENING'
                     WHEN i.claim_unit_ref IS NULL AND i.claim_doc IS NULL THEN 'UNLINKED'
                END
       END AS branch,
       i.trx_class, i.invoice_number, i.invoice_date, i.item_id, p.product_category,
       CASE WHEN branch = 'MANUAL' THEN i.quantity ELSE abs(i.quantity) END AS quantity_invoiced,
       coalesce(i.unit_list_price, CASE WHEN branch = 'OPENING' AND regexp_full_match(m.price_text, '-?\d+(\.\d+)?')
                                        THEN try_cast(m.price_text AS DECIMAL(18,2)) END) AS list_price,
       (list_price * i.quantity)::DECIMAL(18,2) AS ext_list_price,
       i.amount, b.party_name AS bill_name, b.country AS bill_country, s.country AS ship_country,
       CASE WHEN branch = 'MANUAL' THEN nullif(split_part(i.revenue_account, '.', 3), '') ELSE r.tag
       END AS region_segment
FROM invoice_lines i
JOIN customer_sites b ON b.site_use_id = i.bill_site_id AND b.site_use_code = 'BILL_TO'
LEFT JOIN customer_sites s ON s.site_use_id = i.ship_site_id AND s.site_use_code = 'SHIP_TO'
LEFT JOIN products p ON p.item_id = i.item_id
LEFT JOIN live_lookups t ON t.lookup_type = 'MANUAL_TRX_TYPE' AND t.lookup_code = i.trx_type
LEFT JOIN lookup_values r ON r.lookup_type = 'REGION' AND r.lookup_code = b.country
LEFT JOIN opening_stock m ON m.stock_ref = i.claim_unit_ref AND m.invoice_number = i.claim_doc
WHERE i.line_type = 'LINE' AND i.revenue_account IS NOT NULL AND branch IS NOT NULL
