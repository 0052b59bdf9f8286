"""DuckDB reference implementations of the `llm.queries` expressible in plain SQL. Tests compare their results."""

_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_TERMS = rf"regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

SUBSTRING_DEDUP = r"""
    WITH split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
    counted AS (SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) AS copies FROM windows),
    judged AS (
        SELECT *, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) > 1 AS is_removed
        FROM counted)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_TERMS} AS words FROM documents),
    items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 10) AS width FROM benchmark WHERE width > 0),
    phrases AS (
        SELECT item_id, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run FROM items),
    runs AS (
        SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
               unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS run
        FROM docs JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)),
    hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
             FROM runs JOIN phrases USING (run))
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

URL_VERDICTS = f"""
    WITH rules(domain, prefix, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
               ('org', '/fr/', 'allow')),
    urls AS (
        SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS parts,
               translate(parts['host'], {_LOWER}) AS host, parts['path'] AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

SOURCE_DIVERGENCE = rf"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all(translate(text, {_LOWER}), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents),
    uses AS (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
    kept AS (SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
    counts AS (SELECT lang, source, term, count(*) AS uses FROM uses GROUP BY ALL),
    sources AS (SELECT DISTINCT lang, source FROM docs),
    shares AS (
        SELECT lang, source, term, coalesce(uses, 0) AS n,
               1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
               1 + 1000000000 * (total + 5) // sum(total + 5) OVER own AS q
        FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
        WINDOW own AS (PARTITION BY lang, source)),
    gaps AS (
        SELECT lang, a.source, b.source AS item, 0 AS gap FROM sources a JOIN sources b USING (lang)
        UNION ALL
        SELECT lang, a.source, b.source, abs(a.p - b.p) FROM shares a JOIN shares b USING (lang, term)),
    parts AS (
        SELECT lang, source, 'pair' AS part, item, sum(gap) AS value FROM gaps WHERE source != item GROUP BY ALL
        UNION ALL
        SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
    SELECT lang, source, part, item, value::BIGINT AS value,
           row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
    FROM parts QUALIFY part = 'pair' OR rank <= 50
"""
