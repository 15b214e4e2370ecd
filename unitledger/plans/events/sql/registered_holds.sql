-- The registration holds whose contract was registered by the default cutoff.
SELECT DISTINCT *
FROM release_holds
WHERE event_type = 'REG'
  AND contract_number IN (SELECT contract_number FROM inbound_feed
                          WHERE kind IN ('REGISTRATION', 'WARRANTY') AND status = 'SUCCESS'
                            AND event_at::DATE <= DATE '2025-06-15')
