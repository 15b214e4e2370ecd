WITH texts AS (
    SELECT item_text FROM pos_item_match WHERE item_id IS NULL
), forms AS (
    SELECT spelling, upper(regexp_replace(spelling, '[^A-Za-z0-9]', '', 'g')) AS form
    FROM (SELECT item_text AS spelling FROM texts UNION SELECT item_number FROM products)
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY spelling) AS size
    FROM (SELECT DISTINCT spelling, unnest([substr(form, n, 3) FOR n IN range(1, length(form) - 1)]) AS gram FROM forms)
), alike AS (
    SELECT item_text, item_id, count(*) / (typed.size + known.size - count(*)) AS similarity
    FROM texts
    JOIN grams typed ON typed.spelling = item_text
    JOIN grams known ON known.gram = typed.gram
    JOIN products ON item_number = known.spelling
    GROUP BY item_text, item_id, typed.size, known.size
    HAVING similarity >= 0.5
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY item_text ORDER BY similarity DESC, item_id))::INTEGER AS match_rank
    FROM alike
)
SELECT item_text, item_id, similarity, match_rank FROM texts LEFT JOIN ranked USING (item_text)
