WITH fixed AS (
    SELECT u.*, coalesce(u.order_class, c.order_class) AS new_class,
           CASE WHEN u.sent_flag = 'N' AND new_class IN ('DROP SHIP', 'COTERM', 'AUTO REGISTERED') THEN 'N'
                ELSE u.channel_flag
           END AS new_flag,
           coalesce(u.line_source, c.line_source) AS new_source,
           CASE WHEN u.sent_flag = 'N' AND new_source = 'AUTO REGISTERED' THEN 0 ELSE u.grace_days END AS new_grace
    FROM order_units u
    LEFT JOIN line_classification c ON c.line_id = u.line_id
)
SELECT unit_row_id, new_class AS order_class, new_flag AS channel_flag, new_source AS line_source,
       new_grace AS grace_days,
       new_class IS DISTINCT FROM f.order_class OR new_flag IS DISTINCT FROM f.channel_flag
           OR new_source IS DISTINCT FROM f.line_source OR new_grace IS DISTINCT FROM f.grace_days AS changed
FROM fixed f
