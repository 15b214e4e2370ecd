WITH holds AS (
    SELECT DISTINCT hold_id, event_type, deferred_amount FROM release_holds WHERE event_type IN ('REG', 'CASH')
), released AS (
    SELECT hold_id AS released_id, NULL AS release_amount FROM registration_release_stream
    UNION ALL
    SELECT hold_id, release_amount FROM cash_receipt_stream
)
SELECT hold_id, event_type, deferred_amount, IF(count(released_id) > 0, 'RELEASED', 'WAITING') AS state,
       count(released_id) AS events, coalesce(sum(release_amount), 0)::DECIMAL(28,2) AS cash_released
FROM holds LEFT JOIN released ON released_id = hold_id
GROUP BY hold_id, event_type, deferred_amount
