WITH entries AS (
    SELECT item_id, generate_subscripts(prices, 1) AS position, unnest(prices, recursive := true) FROM products
), applying AS (
    SELECT l.line_id, e.position, e.price, e.price_list = l.price_list AS own,
           EXISTS (SELECT 1 FROM lookup_values s
                   WHERE s.lookup_type = 'SECONDARY_LIST' AND s.attribute1 = l.price_list
                     AND s.attribute2 = e.price_list) AS secondary
    FROM order_lines l
    JOIN entries e ON e.item_id = l.item_id
    WHERE l.pricing_date IS NOT NULL
      AND (e.start_date IS NULL OR e.start_date <= l.pricing_date)
      AND (e.end_date IS NULL OR e.end_date >= l.pricing_date)
), found AS (
    SELECT line_id,
           first(price ORDER BY position) FILTER (own) AS own_price,
           first(price ORDER BY position) FILTER (secondary) AS secondary_price
    FROM applying
    GROUP BY line_id
), sourced AS (
    SELECT *,
           CASE WHEN line_category = 'RETURN' THEN
                    CASE WHEN own_price IS NOT NULL THEN 'LIST' WHEN secondary_price IS NOT NULL THEN 'SECONDARY' END
                WHEN unit_list_price > 0 AND seat_priced_flag = 'Y' THEN 'SEAT'
                WHEN unit_list_price > 0 AND order_source = 'Co-Term with Quote' THEN 'COTERM'
                WHEN own_price <> 0 THEN 'LIST'
                WHEN secondary_price IS NOT NULL THEN 'SECONDARY'
                WHEN own_price = 0 THEN 'LIST'
           END AS price_source
    FROM order_lines
    LEFT JOIN found USING (line_id)
)
SELECT line_id,
       CASE price_source WHEN 'SEAT' THEN unit_list_price WHEN 'COTERM' THEN unit_list_price
                         WHEN 'LIST' THEN own_price WHEN 'SECONDARY' THEN secondary_price
       END AS list_price,
       price_source
FROM sourced
