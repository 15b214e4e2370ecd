WITH booked AS (
    SELECT date_trunc('quarter', e.book_date)::DATE AS quarter_start, coalesce(e.region, 'UNKNOWN') AS region,
           coalesce(e.product_category, 'UNKNOWN') AS product_category, e.order_number, x.usd_amount AS amount,
           x.rate_missing, c.channel_flag
    FROM order_line_enriched e
    JOIN line_exchange_rates x USING (line_id)
    JOIN line_classification c USING (line_id)
    WHERE e.cancelled_flag = 'N' AND e.book_date IS NOT NULL
)
SELECT CASE grouping(region, product_category) WHEN 0 THEN 'DETAIL' WHEN 1 THEN 'REGION' ELSE 'QUARTER' END AS level,
       quarter_start, region, product_category, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS usd_amount,
       coalesce(sum(amount) FILTER (channel_flag = 'P'), 0)::DECIMAL(28,2) AS channel_usd_amount,
       count(*) FILTER (rate_missing) AS rate_gaps
FROM booked
GROUP BY quarter_start, ROLLUP (region, product_category)
