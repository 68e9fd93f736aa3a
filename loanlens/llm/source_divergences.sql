-- What `source_divergences` returns, for DuckDB: all terms counted, all sources compared.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT + 2 AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN occurrences USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * n // sum(n) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (sum(n - 2) OVER (PARTITION BY lang, term) + 2)
            // (sum(n - 2) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang, source))
            AS q
    FROM counts
), distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares AS a JOIN shares AS b USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs)
    JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE item != source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 2 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
