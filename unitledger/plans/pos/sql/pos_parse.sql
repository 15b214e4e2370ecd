WITH sent AS (
    SELECT record_id, field, nullif(trim(raw, ' '), '') AS text
    FROM pos_column_map
    UNPIVOT INCLUDE NULLS (raw FOR field IN (date_invoiced, date_shipped, ext_pos_amt, quantity, selling_price))
    WHERE layout IS NOT NULL
), typed AS (
    SELECT s.*, regexp_extract(s.text, '^(\d\d?)/(\d\d?)/(\d\d|\d{4})$', ['m', 'd', 'y']) AS slashed,
           CASE WHEN len(slashed['y']) = 4 THEN nullif(slashed['y'], '0000')
                WHEN slashed['y'] >= '50' THEN '19' || slashed['y']
                WHEN slashed['y'] <> '' THEN '20' || slashed['y']
           END AS full_year,
           coalesce(try_cast(full_year || '-' || slashed['m'] || '-' || slashed['d'] AS DATE), d.day) AS as_date,
           replace(replace(s.text, ',', ''), '$', '') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?\d{1,12}(\.\d+)?') THEN try_cast(bare AS DECIMAL(18,2))
           END AS as_amount,
           CASE WHEN regexp_full_match(s.text, '[+-]?\d{1,6}') THEN try_cast(s.text AS INTEGER) END AS as_quantity
    FROM sent s
    LEFT JOIN text_dates d ON d.text = upper(s.text)
), judged AS (
    SELECT *, min(field) FILTER (
        CASE WHEN field LIKE 'date%' THEN (text LIKE '%/%' OR text LIKE '%-%') AND as_date IS NULL
             WHEN field = 'quantity' THEN text IS NOT NULL AND as_quantity IS NULL
             ELSE text IS NOT NULL AND as_amount IS NULL
        END) OVER (PARTITION BY record_id) AS bad_field
    FROM typed
)
SELECT record_id, CASE WHEN bad_field IS NULL THEN 'S' ELSE 'E' END AS status, bad_field,
       min(as_date) FILTER (bad_field IS NULL AND field = 'date_invoiced') AS date_invoiced,
       min(as_date) FILTER (bad_field IS NULL AND field = 'date_shipped') AS date_shipped,
       min(as_amount) FILTER (bad_field IS NULL AND field = 'ext_pos_amt') AS ext_pos_amt,
       min(as_quantity) FILTER (bad_field IS NULL AND field = 'quantity') AS quantity,
       min(as_amount) FILTER (bad_field IS NULL AND field = 'selling_price') AS selling_price
FROM judged
GROUP BY record_id, bad_field
