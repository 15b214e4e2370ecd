WITH texts AS (
    SELECT DISTINCT serial_number AS serial_text, translate(trim(serial_number, ' '), '- ', '%%') AS pattern
    FROM pos_split
    WHERE serial_number IS NOT NULL
)
SELECT serial_text,
       CASE WHEN pattern <> '' AND EXISTS (SELECT 1 FROM install_base WHERE serial_number LIKE pattern) THEN 'Y'
            ELSE 'N'
       END AS serial_exists
FROM texts
