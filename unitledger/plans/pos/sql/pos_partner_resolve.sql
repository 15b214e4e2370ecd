WITH sent AS (
    SELECT m.record_id, contains(m.file_name, 'MULTI_POS') AS mass_file,
           CASE WHEN contains(m.file_name, 'MULTI_POS') THEN m.disti_cust_number
                ELSE (SELECT CASE WHEN count(*) = 1 THEN min(attribute1) END FROM lookup_values
                      WHERE lookup_type = 'POS_PARTNER' AND contains(m.file_name, lookup_code))
           END AS sender
    FROM pos_column_map m
    JOIN pos_parse p ON p.record_id = m.record_id AND p.status = 'S'
), resolved AS (
    SELECT *, (SELECT CASE WHEN count(*) = 1 THEN min(account_id) END FROM accounts
               WHERE account_number = sender AND (NOT mass_file OR sales_channel = 'CHANNEL_PARTNER')) AS account_id
    FROM sent
), primary_sites AS (
    SELECT account_id, site_use_code, min(site_use_id) AS site_id
    FROM customer_sites
    WHERE primary_flag = 'Y'
    GROUP BY ALL
    HAVING count(*) = 1
)
SELECT r.record_id, r.mass_file, r.account_id, a.party_id,
       CASE WHEN r.account_id IS NOT NULL THEN 'DS' END AS party_type,
       s.site_id AS ship_site_id, b.site_id AS bill_site_id
FROM resolved r
LEFT JOIN accounts a ON a.account_id = r.account_id
LEFT JOIN primary_sites s ON s.account_id = r.account_id AND s.site_use_code = 'SHIP_TO'
LEFT JOIN primary_sites b ON b.account_id = r.account_id AND b.site_use_code = 'BILL_TO'
