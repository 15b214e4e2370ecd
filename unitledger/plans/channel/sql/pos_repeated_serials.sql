SELECT upper(trim(serial_number, ' ')) AS serial_key,
       count(*) FILTER (quantity > 0) AS sale_count, count(*) FILTER (quantity < 0) AS return_count,
       count(DISTINCT account_id) FILTER (quantity > 0) AS account_count,
       min(sale_date) FILTER (quantity > 0) AS first_sale_date, max(sale_date) FILTER (quantity > 0) AS last_sale_date
FROM resale_lines
WHERE status IN ('PROCESSED', 'CLOSED') AND trim(serial_number, ' ') <> ''
GROUP BY serial_key
HAVING sale_count - return_count >= 2
