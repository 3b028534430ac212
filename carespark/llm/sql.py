"""DuckDB reference queries for the corpus reports that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Bitwise CRC-32 of doc_id as a decimal string.
_ID_CHECKSUM = """xor(list_reduce(
    [4294967295::BIGINT] || flatten([[(ascii(c) >> b) & 1 FOR b IN range(8)] FOR c IN split(doc_id::TEXT, '')]),
    lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * 3988292384)), 4294967295)"""

UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM (SELECT *, {_ID_CHECKSUM} % 7 = 2 AS held_out FROM documents)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), sizes AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes GROUP BY ALL
"""

SOURCE_DIVERGENCES = rf"""
WITH docs AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(terms) AS term FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*)::HUGEINT + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), groups AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, n,
        1 + 1000000000 * (coalesce(n, 0)::HUGEINT + 5) // sum(coalesce(n, 0) + 5) OVER (PARTITION BY lang, source) AS p
    FROM groups JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM groups JOIN (SELECT lang, source AS item FROM groups) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
