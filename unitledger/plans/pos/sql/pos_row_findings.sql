-- Per unit row, everything that validation can find out about it.
WITH aliases AS (
    SELECT attribute1 AS account_number, attribute2 AS item_text, min(meaning) AS item_number
    FROM live_lookups
    WHERE lookup_type = 'ITEM_ALIAS'
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT s.*, m.file_name, m.item_number AS item_text, r.account_id, r.mass_file,
       i.item_id AS by_text, n.item_id AS by_serial, aliased.item_id AS by_alias,
       EXISTS (SELECT 1 FROM lookup_values g
               WHERE g.lookup_type = 'GL_PERIOD' AND g.tag = 'O'
                 AND coalesce(p.date_invoiced, p.date_shipped) BETWEEN g.start_date AND g.end_date) AS period_open
FROM pos_split s
JOIN pos_column_map m ON m.record_id = s.record_id
JOIN pos_parse p ON p.record_id = s.record_id
JOIN pos_partner_resolve r ON r.record_id = s.record_id
LEFT JOIN pos_item_match i ON i.item_text = m.item_number
LEFT JOIN pos_serial_match n ON n.serial_text = s.serial_number
LEFT JOIN accounts a ON a.account_id = r.account_id
LEFT JOIN aliases x ON x.account_number = a.account_number AND x.item_text = m.item_number
LEFT JOIN products aliased ON aliased.item_number = x.item_number
