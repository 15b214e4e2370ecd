WITH texts AS (
    SELECT DISTINCT serial_number AS serial_text, trim(serial_number, ' ') AS trimmed,
           translate(trimmed, '- ', '%%') AS pattern
    FROM pos_split
    WHERE serial_number IS NOT NULL
), known AS (
    SELECT DISTINCT item_id, serial_number FROM install_base
), opening_stock AS (
    SELECT item_id, trim(from_serial, ' ') AS serial_number FROM stock_moves WHERE source_code = 'MA'
), tried AS (
    SELECT serial_text,
           (SELECT CASE WHEN count(*) = 1 THEN min(item_id) END FROM known WHERE serial_number = trimmed) AS exact,
           (SELECT CASE WHEN count(*) = 1 THEN min(item_id) END FROM known
            WHERE serial_number LIKE pattern) AS wildcard,
           (SELECT CASE WHEN count(DISTINCT item_id) = 1 THEN min(item_id) END FROM opening_stock
            WHERE serial_number LIKE pattern) AS opening
    FROM texts
)
SELECT serial_text, coalesce(exact, wildcard, opening) AS item_id,
       CASE WHEN exact IS NOT NULL THEN 'EXACT'
            WHEN wildcard IS NOT NULL THEN 'WILDCARD'
            WHEN opening IS NOT NULL THEN 'OPENING'
       END AS tier
FROM tried
