SELECT contract_number, start_date, end_date, registration_date, rule_start, rule_end,
       count(*) OVER (PARTITION BY contract_number) AS cover_count
FROM dated_covers
WHERE contract_number IS NOT NULL AND cover_status IN ('ACTIVE', 'SIGNED')
QUALIFY row_number() OVER (PARTITION BY contract_number ORDER BY record_id) = 1
