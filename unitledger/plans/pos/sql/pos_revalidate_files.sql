WITH retried AS (
    SELECT f.record_id, f.split_no, f.file_name, f.period_open,
           CASE WHEN item_text IS NOT NULL THEN coalesce(by_text, by_serial, by_alias) END AS item_id
    FROM pos_row_findings f
    JOIN pos_validate v ON v.record_id = f.record_id AND v.split_no = f.split_no AND v.status = 'E'
)
SELECT record_id, split_no, file_name, item_id,
       CASE WHEN item_id IS NOT NULL AND period_open THEN 'V' ELSE 'E' END AS status,
       bool_and(item_id IS NOT NULL AND period_open) OVER (PARTITION BY file_name) AS file_clear
FROM retried
