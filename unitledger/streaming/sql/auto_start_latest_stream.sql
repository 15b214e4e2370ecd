SELECT contract_number, max(f.message_id) AS message_id, last(event_at ORDER BY f.message_id) AS auto_start_at,
       count(DISTINCT f.message_id) AS update_count
FROM inbound_feed f
WHERE kind = 'AUTOSTART' AND (status = 'N' OR status IS NULL) AND contract_number IS NOT NULL
GROUP BY contract_number
