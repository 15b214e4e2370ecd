-- The true counts that the reach estimate approximates.
WITH sales AS (
    SELECT account_id, date_trunc('quarter', sale_date)::DATE AS quarter_start,
           nullif(translate(trim(COLUMNS(['end_customer', 'reseller_name']), ' '),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
    FROM resale_lines
    WHERE status IN ('PROCESSED', 'CLOSED') AND quantity > 0 AND account_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT account_id, quarter_start, count(*) AS line_count, count(DISTINCT end_customer) AS end_customers,
       count(DISTINCT reseller_name) AS resellers
FROM sales
GROUP BY GROUPING SETS ((account_id, quarter_start), (quarter_start))
