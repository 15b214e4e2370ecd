WITH latest AS (
    SELECT * FROM inbound_feed
    WHERE kind = 'AUTOSTART' AND (status = 'N' OR status IS NULL) AND contract_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY message_id DESC) = 1
), contracts AS (
    SELECT * FROM dated_covers QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY record_id) = 1
)
SELECT u.contract_number, u.message_id,
       CASE WHEN c.record_id IS NULL THEN 'NOT_FOUND'
            WHEN u.event_at > c.registration_date::TIMESTAMP THEN 'REGISTERED'
            WHEN u.event_at::DATE = c.auto_start OR u.event_at::DATE = c.start_date THEN 'UNCHANGED'
            ELSE 'CHANGED'
       END AS outcome,
       CASE WHEN outcome IN ('NOT_FOUND', 'REGISTERED') THEN 'E' ELSE 'P' END AS process_flag,
       CASE WHEN outcome = 'CHANGED' THEN round((epoch_us(u.event_at) - epoch_us(c.start_date::TIMESTAMP)) / 86400e6)
       END::INTEGER AS grace_days,
       c.start_date + grace_days AS new_rule_start,
       c.end_date + grace_days AS new_rule_end
FROM latest u
LEFT JOIN contracts c ON c.contract_number = u.contract_number
