WITH all_movements AS (
    SELECT party_id, moved_at::DATE AS day, 'received' AS flow, quantity AS change
    FROM stock_moves
    WHERE source_code = 'MA'
    UNION ALL
    SELECT party_id, ship_date, 'received', quantity
    FROM order_units
    JOIN accounts USING (account_id)
    WHERE status = 'CLOSED' AND parent_flag = 'Y' AND channel_flag = 'P'
    UNION ALL
    SELECT party_id, sale_date, CASE WHEN quantity > 0 THEN 'resold' ELSE 'taken_back' END, -quantity
    FROM resale_lines
    JOIN accounts USING (account_id)
    WHERE status IN ('PROCESSED', 'CLOSED') AND coalesce(item_number, '') <> 'COTERM'
), movements AS (
    SELECT *, date_trunc('month', day)::DATE AS moved_in
    FROM all_movements
    WHERE party_id IS NOT NULL AND change <> 0 AND day <= DATE '2025-06-30'
), months AS (
    SELECT moment::DATE AS month_start
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) AS calendar(moment)
)
SELECT party_id, month_start,
       coalesce(sum(change) FILTER (moved_in < month_start), 0)::BIGINT AS opening,
       coalesce(sum(change) FILTER (moved_in = month_start AND flow = 'received'), 0)::BIGINT AS received,
       coalesce(-sum(change) FILTER (moved_in = month_start AND flow = 'resold'), 0)::BIGINT AS resold,
       coalesce(sum(change) FILTER (moved_in = month_start AND flow = 'taken_back'), 0)::BIGINT AS taken_back,
       coalesce(sum(change) FILTER (moved_in <= month_start), 0)::BIGINT AS closing
FROM movements, months
GROUP BY party_id, month_start
