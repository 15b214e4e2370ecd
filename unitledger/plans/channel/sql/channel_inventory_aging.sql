WITH aged AS (
    SELECT *, (DATE '2025-07-01' - invoice_date)::INTEGER AS age
    FROM ending_inventory
    QUALIFY row_number() OVER (PARTITION BY source, source_id, account_id ORDER BY invoice_date, invoice_line_id) = 1
)
SELECT account_id, product_family,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+'
       END AS age_band,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(ext_net_price), 0)::DECIMAL(28,2) AS net_value,
       max(age) AS oldest_days
FROM aged
LEFT JOIN products USING (item_id)
GROUP BY ALL
