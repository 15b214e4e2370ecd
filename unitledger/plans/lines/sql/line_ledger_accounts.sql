WITH parts AS (
    SELECT l.line_id, string_split(o.attribute1, '.') AS r, string_split(o.attribute2, '.') AS u,
           string_split(w.attribute1, '.') AS w, g.tag AS region, p.sales_account, p.cost_account,
           (SELECT d.tag FROM lookup_values d
            WHERE d.lookup_type = 'DEFERRED_ACCOUNT' AND upper(d.lookup_code) = upper(p.product_category)
            ORDER BY d.lookup_code LIMIT 1) AS deferred
    FROM order_lines l
    LEFT JOIN products p ON p.item_id = l.item_id
    LEFT JOIN customer_sites b ON b.site_use_id = l.bill_site_id AND b.site_use_code = 'BILL_TO'
    LEFT JOIN lookup_values g ON g.lookup_type = 'REGION' AND g.lookup_code = b.country
    LEFT JOIN lookup_values o ON o.lookup_type = 'ORDER_TYPE' AND o.lookup_code = l.order_type
    LEFT JOIN lookup_values w ON w.lookup_type = 'WAREHOUSE' AND w.lookup_code = l.warehouse
)
SELECT line_id,
       concat(r[1], '.', r[2], '.', region, '.', r[4], '.', sales_account, '.', r[6], '.', r[7]) AS revenue_account,
       concat(r[1], '.', r[2], '.', region, '.', r[4], '.', cost_account, '.', r[6], '.', r[7]) AS cogs_account,
       concat(u[1], '.', u[2], '.', u[3], '.', u[4], '.', deferred, '.', u[6], '.', u[7]) AS deferred_account,
       concat(w[1], '.', w[2], '.', w[3], '.', w[4], '.', w[5], '.', w[6], '.', w[7]) AS deferred_cogs_account,
       len(list_filter(r[1:2] || [region, r[4], sales_account, cost_account] || r[6:7] || w[1:7] || [u[1]],
                       lambda part: part <> '')) IS NOT DISTINCT FROM 16 AS complete
FROM parts
