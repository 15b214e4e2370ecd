WITH months AS (
    SELECT u.*, p.product_category, l.currency,
           unnest(generate_series(date_trunc('month', u.rule_start), u.rule_end::TIMESTAMP, INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM order_units u
    LEFT JOIN products p ON p.item_id = u.item_id
    LEFT JOIN order_lines l ON l.line_id = u.line_id
    WHERE u.status = 'CLOSED' AND u.ext_price <> 0 AND u.rule_start <= u.rule_end
), earned AS (
    SELECT *, round(((ext_price * 1000)::BIGINT * (least(last_day(month_start), rule_end) - rule_start + 1)
                     // (rule_end - rule_start + 1)) * 0.001, 2) AS so_far
    FROM months
), shares AS (
    SELECT *, so_far - lag(so_far, 1, 0) OVER (PARTITION BY unit_row_id ORDER BY month_start) AS share FROM earned
)
SELECT month_start, product_category, currency, sum(share)::DECIMAL(28,2) AS revenue, count(*) AS unit_rows,
       sum(ext_price - so_far)::DECIMAL(28,2) AS deferred_after
FROM shares
GROUP BY ALL
