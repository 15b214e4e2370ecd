SELECT l.line_id, s.country AS bill_country,
       TRY_CAST(regexp_extract(live.attribute1, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS general_grace_days,
       live.number1 AS country_grace_days, listed.number1 AS listed_grace_days
FROM order_lines l
LEFT JOIN customer_sites s ON s.site_use_id = l.bill_site_id AND s.site_use_code = 'BILL_TO'
LEFT JOIN live_lookups live ON live.lookup_type = 'REGION' AND live.lookup_code = s.country
LEFT JOIN lookup_values listed ON listed.lookup_type = 'REGION' AND listed.lookup_code = s.country
