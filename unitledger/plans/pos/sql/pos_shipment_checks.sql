WITH held AS (
    SELECT u.source, a.account_id, u.item_id, upper(u.serial_number) AS serial_key, upper(u.po_number) AS po_key
    FROM channel_unit_pool u
    JOIN accounts a ON a.party_id = u.party_id
    UNION ALL
    SELECT source, account_id, item_id, upper(serial_number), upper(po_number) FROM channel_unit_pool WHERE source = 'R'
)
SELECT v.record_id, v.split_no,
       v.quantity = 1 AND EXISTS (SELECT 1 FROM resale_lines r
                                  WHERE r.status IN ('PROCESSED', 'CLOSED') AND r.link_ref IS NOT NULL
                                    AND r.serial_number = v.serial_number) AS already_reported,
       (SELECT min(h.source) FROM held h
        WHERE h.account_id = v.account_id AND h.item_id = v.item_id
          AND h.serial_key = upper(v.serial_number)) AS serial_source,
       EXISTS (SELECT 1 FROM held h
               WHERE h.account_id = v.account_id AND h.item_id = v.item_id
                 AND h.po_key = upper(v.po_number)) AS po_known
FROM pos_validated_rows v
WHERE v.status = 'V'
