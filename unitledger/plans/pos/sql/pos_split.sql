WITH accepted AS (
    SELECT p.record_id, p.quantity, m.serial_number
    FROM pos_parse p
    JOIN pos_column_map m ON m.record_id = p.record_id
    WHERE p.status = 'S'
), listed AS (
    SELECT *, regexp_extract_all(replace(serial_number, ',', ' '), '[^,][^ /][^\[[:space:]]+') AS tokens
    FROM accepted
    WHERE abs(quantity) > 1 AND serial_number IS NOT NULL
)
SELECT record_id, 1 AS split_no, quantity, serial_number FROM accepted WHERE quantity IS NULL OR abs(quantity) <= 1
UNION ALL
SELECT record_id, unnest(generate_series(1, abs(quantity)))::INTEGER, sign(quantity), NULL
FROM accepted
WHERE abs(quantity) > 1 AND serial_number IS NULL
UNION ALL
SELECT record_id, generate_subscripts(tokens, 1)::INTEGER, sign(quantity),
       nullif(replace(trim(unnest(tokens), ' '), ';', ''), '')
FROM listed
