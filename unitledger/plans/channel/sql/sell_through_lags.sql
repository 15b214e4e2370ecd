-- Per unit shipped to a distributor, the days until its first resale.
SELECT u.unit_row_id, u.account_id, u.item_id, u.ship_date,
       ((SELECT min(r.sale_date) FROM resale_lines r
         WHERE r.status IN ('PROCESSED', 'CLOSED') AND r.quantity > 0
           AND r.link_ref = u.batch_id::VARCHAR) - u.ship_date)::INTEGER AS lag_days
FROM order_units u
WHERE u.status = 'CLOSED' AND u.parent_flag = 'Y' AND u.channel_flag = 'P'
  AND u.account_id IS NOT NULL AND u.ship_date IS NOT NULL
