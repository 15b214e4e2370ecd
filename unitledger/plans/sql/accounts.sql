-- An account has the values of its lowest site.
SELECT *
FROM customer_sites
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY site_use_id) = 1
