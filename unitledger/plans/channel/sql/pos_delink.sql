WITH judged AS (
    SELECT *, coalesce(status = 'PROCESSED', false) AND resale_batch_id IN (
        SELECT max(resale_batch_id) FROM resale_lines WHERE account_id IS NOT NULL GROUP BY account_id) AS undone
    FROM resale_lines
)
SELECT resale_line_id, resale_batch_id,
       CASE WHEN NOT undone THEN link_doc END AS link_doc,
       CASE WHEN NOT undone THEN link_ref END AS link_ref,
       CASE WHEN NOT undone THEN link_message END AS link_message,
       undone AND coalesce(j.link_doc, j.link_ref, j.link_message) IS NOT NULL AS cleared
FROM judged j
