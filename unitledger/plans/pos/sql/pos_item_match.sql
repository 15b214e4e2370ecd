WITH texts AS (
    SELECT item_number AS item_text, count(*) AS row_count
    FROM pos_column_map
    WHERE item_number IS NOT NULL
    GROUP BY ALL
), tried AS (
    SELECT *,
           (SELECT CASE WHEN count(*) = 1 THEN min(item_id) END FROM products WHERE item_number = item_text) AS exact,
           (SELECT CASE WHEN count(*) = 1 THEN min(item_id) END FROM products
            WHERE replace(item_number, '-', '') LIKE translate(trim(item_text, ' '), '- ', '%%')) AS wildcard,
           (SELECT CASE WHEN count(*) = 1 THEN min(item_id) END FROM products
            WHERE upper(item_number || '-US') = upper(item_text)) AS suffixed
    FROM texts
)
SELECT item_text, coalesce(exact, wildcard, suffixed) AS item_id,
       CASE WHEN exact IS NOT NULL THEN 'EXACT'
            WHEN wildcard IS NOT NULL THEN 'WILDCARD'
            WHEN suffixed IS NOT NULL THEN 'SUFFIX'
       END AS tier,
       row_count
FROM tried
