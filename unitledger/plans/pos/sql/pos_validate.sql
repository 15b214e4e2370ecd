WITH searched AS (
    SELECT *, coalesce(account_id IS NOT NULL AND abs(quantity) = 1, false) AS checked,
           CASE WHEN NOT checked THEN NULL
                WHEN item_text IS NULL THEN CASE WHEN mass_file THEN by_serial END
                WHEN serial_number IS NULL THEN by_text
                ELSE coalesce(by_text, by_serial, by_alias)
           END AS item_id
    FROM pos_row_findings
)
SELECT record_id, split_no, account_id, item_id,
       CASE WHEN NOT checked THEN 'N' WHEN item_id IS NOT NULL AND period_open THEN 'V' ELSE 'E' END AS status,
       CASE WHEN status <> 'E' THEN NULL WHEN period_open THEN 'ITEM' WHEN item_id IS NULL THEN 'BOTH' ELSE 'PERIOD'
       END AS reason
FROM searched
