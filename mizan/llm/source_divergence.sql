-- How far the word use of each source departs from that of others in its language (DuckDB dialect, table `documents`).
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM words GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), langs AS (
    SELECT lang, sum(n) AS total, count(*) AS terms FROM kept GROUP BY lang
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), found AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY lang, source, term
), counts AS (
    SELECT s.lang, s.source, k.term, k.n AS lang_n, coalesce(f.n, 0) AS n
    FROM sources s JOIN kept k ON s.lang = k.lang
    LEFT JOIN found f ON f.lang = s.lang AND f.source = s.source AND f.term = k.term
), totals AS (
    SELECT lang, source, sum(n) AS total FROM counts GROUP BY lang, source
), shares AS (
    SELECT c.lang, c.source, c.term, c.n,
           1 + (1000000000 * (c.n + 5))::HUGEINT // (t.total + 5 * l.terms)::HUGEINT AS p,
           1 + (1000000000 * (c.lang_n + 5))::HUGEINT // (l.total + 5 * l.terms)::HUGEINT AS q
    FROM counts c JOIN totals t USING (lang, source) JOIN langs l USING (lang)
), distances AS (
    SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source
    GROUP BY a.lang, a.source, b.source
), parts AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN distances d ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM parts
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
