WITH judged AS (
    SELECT u.unit_row_id, u.batch_id,
           p.product_family IS NULL OR p.product_category IS NULL OR p.product_line IS NULL
               OR p.product_class IS NULL OR p.product_group IS NULL OR a.line_id IS NULL AS incomplete
    FROM order_units u
    LEFT JOIN products p ON p.item_id = u.item_id
    LEFT JOIN line_ledger_accounts a ON a.line_id = u.line_id AND a.complete
)
SELECT *, count(*) OVER batch AS batch_rows, 'N' AS mark
FROM judged
WINDOW batch AS (PARTITION BY batch_id)
QUALIFY batch_rows > 1 AND bool_or(incomplete) OVER batch
