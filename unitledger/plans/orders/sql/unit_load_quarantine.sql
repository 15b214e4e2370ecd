WITH judged AS (
    SELECT parent_line_id, line_id, count(*) AS unit_rows,
           CASE WHEN max(abs(ext_price)) >= 5000 THEN 'ext_price'
                WHEN max(abs(ext_list_price)) >= 5000 THEN 'ext_list_price' END AS bad_column
    FROM explode_order_units
    GROUP BY parent_line_id, line_id
), families AS (
    SELECT *, count(bad_column) OVER (PARTITION BY parent_line_id) = 0 AS sound FROM judged
)
SELECT parent_line_id, line_id, unit_rows, IF(sound, unit_rows, 0) AS loaded_rows,
       CASE WHEN sound THEN 'LOADED' WHEN bad_column IS NULL THEN 'ROLLED_BACK' ELSE 'FAILED' END AS outcome, bad_column
FROM families
