WITH released AS (
    SELECT hold_id FROM registration_events
    UNION SELECT hold_id FROM history_registration_events
    UNION SELECT hold_id FROM cash_events
    UNION SELECT hold_id FROM delivery_events
    UNION SELECT hold_id FROM license_events WHERE own_line
)
SELECT h.event_type, h.module_code, h.data_source, l.currency, count(*) AS holds, count(r.hold_id) AS released_holds,
       coalesce(sum(h.deferred_amount) FILTER (r.hold_id IS NOT NULL), 0)::DECIMAL(28,2) AS released_amount,
       coalesce(sum(h.deferred_amount) FILTER (r.hold_id IS NULL), 0)::DECIMAL(28,2) AS held_amount
FROM (SELECT DISTINCT * FROM release_holds) h
LEFT JOIN released r ON r.hold_id = h.hold_id
LEFT JOIN order_lines l ON l.line_id = h.line_id
GROUP BY ALL
