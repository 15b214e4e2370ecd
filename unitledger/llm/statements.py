"""Reference DuckDB SQL for some of the queries, used by the tests to validate operator output."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

# Requires a ``training`` table with the doc_id of each training document.
WORD_UNIGRAM_SCORES = r"""
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc_id, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), ' end')) AS token FROM lowered
), counts AS (
    SELECT token, count(*) AS n FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id,
       count(*) AS n_tokens,
       count(n) AS n_known,
       (SELECT coalesce(sum(n), 0) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(n, 0) + 0.5)
           / (SELECT coalesce(sum(n), 0) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

# Requires a ``rules`` table with columns (host, path, verdict).
LONGEST_URL_RULES = r"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, located.host, located.path, rules.host || rules.path AS rule, verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || located.host, '.' || rules.host) AND starts_with(located.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Operates on hex-encoded text, with two digits per byte.
REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, hex(coalesce(text, '')) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), pages AS (
    SELECT doc_id, n_bytes, unnest(range(0, n_bytes, 100)) AS page, substr(digits, 2 * page + 1, 600) AS near FROM texts
), windows AS (
    SELECT doc_id, page + n AS start, unhex(substr(near, 2 * n + 1, 400)) AS passage
    FROM pages, range(100) AS offsets(n) WHERE start + 200 <= n_bytes
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1
), gaps AS (
    SELECT doc_id, start AS stop, lag(start + 200, 1, 0) OVER (PARTITION BY doc_id ORDER BY start) AS resume
    FROM (FROM repeated UNION ALL SELECT doc_id, n_bytes FROM texts)
), kept AS (
    SELECT doc_id, n_bytes, resume, stop, substr(digits, 2 * resume + 1, 2 * (stop - resume)) AS digits
    FROM gaps JOIN texts USING (doc_id) WHERE resume < stop OR resume = 0
)
SELECT doc_id,
       n_bytes,
       (n_bytes - sum(stop - resume))::BIGINT AS n_removed,
       count(*) FILTER (stop < n_bytes) AS n_spans,
       sha256(unhex(string_agg(digits, '' ORDER BY stop))) AS kept_sha256
FROM kept
GROUP BY doc_id, n_bytes
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), shares AS (
    SELECT lang, source, term, q, count(doc) AS n,
           1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN overall USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY lang, source, term, q
), distances AS (
    SELECT lang, one.source, other.source AS item, sum((one.p - other.p) * (one.p - other.p) // other.p) AS value
    FROM shares AS one JOIN shares AS other USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 200
"""
