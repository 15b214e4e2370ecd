WITH packages AS (
    SELECT item_id, string_split(item_number, '-') AS parts,
           left(CASE WHEN len(parts) > 3 THEN array_to_string(parts[4:], '-') ELSE item_number END, 3) AS package
    FROM products
)
SELECT h.hold_id, c.record_id, h.contract_number, h.support_type, c.serial_number,
       c.registration_date, c.rule_start, c.rule_end, 1::BIGINT AS child_count
FROM registered_holds h
JOIN dated_covers c ON c.contract_number = h.contract_number
JOIN packages p ON p.item_id = c.service_item_id
JOIN lookup_values s ON s.lookup_type = 'SUPPORT_PACKAGE' AND s.lookup_code = p.package
WHERE h.data_source = 'HISTORY' AND s.meaning = h.support_type AND c.cover_status IN ('ACTIVE', 'SIGNED', 'EXPIRED')
  AND coalesce(c.instance_status, '') <> 'EXPIRED' AND c.registration_date IS NOT NULL
