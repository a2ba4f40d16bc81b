"""DuckDB reference implementations of the text queries that can be fully expressed in SQL.

They define the expected results without indexes, signatures or salting, so suit only small tables.
"""

import string

_TEXTS_CTE = r"""
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, lang, source, coalesce(text, '') AS body
    FROM documents)"""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _terms_sql(text_expr: str) -> str:
    lowercase_expr = f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    return rf"regexp_extract_all({lowercase_expr}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _words_cte(split_expr: str) -> str:
    return f"""
words AS MATERIALIZED (
    SELECT doc, unnest(split) AS word, unnest(range(len(split))) AS place, len(split) AS n_words
    FROM (SELECT doc, {split_expr} AS split FROM texts))"""


REPEATED_SUBSTRINGS_SQL = f"""
WITH {_TEXTS_CTE},
chunks AS MATERIALIZED (
    SELECT doc, origin, encode(body)[origin + 1:origin + 1199] AS data
    FROM (SELECT *, unnest(range(0, strlen(body), 1000)) AS origin FROM texts)),
bytes AS (
    SELECT doc, origin + n AS place, data[n:n] AS byte, md5_number(data[n:n + 199]) AS gram,
        n + 199 <= octet_length(data) AS fits
    FROM (SELECT *, unnest(range(1, least(octet_length(data), 1000) + 1)) AS n FROM chunks)),
starts AS (SELECT *, fits AND count(*) OVER (PARTITION BY gram) > 1 AS repeats FROM bytes),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 199 PRECEDING) AS gone
    FROM starts),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc ORDER BY place) AS opens
    FROM covered),
cuts AS (
    SELECT doc, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
        string_agg(hex(byte), '' ORDER BY place) FILTER (NOT gone) AS kept
    FROM runs GROUP BY doc)
SELECT doc_id, strlen(body) AS n_bytes, coalesce(n_removed, 0) AS n_removed,
    coalesce(n_spans, 0) AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256
FROM texts LEFT JOIN cuts USING (doc)
"""

DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE}, {_words_cte(f"regexp_extract_all(lower(body), {_WORD_PATTERN})")},
shingles AS MATERIALIZED (
    SELECT doc, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc) AS size
    FROM (
        SELECT doc, string_agg(word, ' ') OVER ahead AS shingle FROM words
        WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place <= greatest(n_words - 5, 0))
    GROUP BY doc, shingle),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 9 * sum(least(a.weight, b.weight)) >= 4 * (a.size + b.size)
    UNION SELECT a.doc, b.doc FROM texts a JOIN texts b USING (body)),
reached AS (
    SELECT doc, doc_id AS member FROM texts
    UNION SELECT other, member FROM reached JOIN links USING (doc))
SELECT doc_id, min(member) AS class_id FROM texts JOIN reached USING (doc) GROUP BY doc, doc_id
"""

QUALITY_SIGNALS_SQL = f"""
WITH {_TEXTS_CTE}, {_words_cte(f"regexp_extract_all(body, {_WORD_PATTERN})")},
triples AS (
    SELECT *, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM words WINDOW text AS (PARTITION BY doc ORDER BY place)),
covered AS (
    SELECT *, max(uses) OVER (PARTITION BY doc ORDER BY place ROWS 2 PRECEDING) > 1 AS repeats
    FROM (SELECT *, count(triple) OVER (PARTITION BY doc, triple) AS uses FROM triples)),
word_counts AS (
    SELECT doc, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(*) FILTER (repeats) AS n_repeat_words,
        count(*) FILTER (length(word) > 1 AND word = upper(word) AND word <> lower(word)) AS n_upper
    FROM texts LEFT JOIN covered USING (doc) GROUP BY doc),
line_counts AS (
    SELECT doc, sum(again) AS lines, sum(again * size) AS line_words
    FROM (
        SELECT doc, count(*) - 1 AS again, len(regexp_extract_all(line, {_WORD_PATTERN})) AS size
        FROM (SELECT doc, unnest(string_split(body, chr(10))) AS line FROM texts)
        GROUP BY doc, line)
    WHERE size > 0 GROUP BY doc),
counted AS MATERIALIZED (
    SELECT * EXCLUDE (body), len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
    FROM texts JOIN word_counts USING (doc) LEFT JOIN line_counts USING (doc)),
signals AS (
    SELECT doc, lang, source, base_failed, unnest(range(5)) AS number,
        unnest(['word_length', 'symbols', 'duplicate_lines', 'repetition', 'upper_case']) AS signal,
        unnest([0.5, 0.04, 0.1, 0.12, 0.08]::DOUBLE[]) AS min_spread,
        unnest([word_chars, n_symbols, coalesce(line_words, 0), n_repeat_words, n_upper])
            / greatest(n_words, 1) AS value
    FROM counted),
scoped AS (
    SELECT *, unnest([[lang, source], [lang], []]) AS scope,
        pow(1.02::DOUBLE, round(ln(greatest(value, 1e-4)) / ln(1.02))) AS binned
    FROM signals WHERE NOT base_failed),
quartiles AS (
    SELECT scope, signal, quantile_disc(binned, [0.25, 0.75]) AS q
    FROM scoped GROUP BY scope, signal HAVING count(*) >= 100 OR len(scope) = 0),
narrowest AS (
    SELECT lang, source, signal, arg_max(q, len(scope)) AS q
    FROM scoped JOIN quartiles USING (scope, signal) GROUP BY lang, source, signal),
outside AS (
    SELECT doc, string_agg(signal, ',' ORDER BY number) AS failed
    FROM (
        SELECT s.*, q, 3 * greatest(q[2] - q[1], min_spread) AS margin
        FROM signals s JOIN narrowest n ON s.signal = n.signal
            AND s.lang IS NOT DISTINCT FROM n.lang AND s.source IS NOT DISTINCT FROM n.source)
    WHERE value > q[2] + margin OR (signal = 'word_length' AND value < q[1] - margin)
    GROUP BY doc)
SELECT doc_id, n_words, word_chars, n_symbols, coalesce(lines, 0)::BIGINT AS n_dup_lines,
    n_repeat_words, base_failed, NOT base_failed AND failed IS NULL AS kept,
    coalesce(failed, '') AS failed_signals
FROM counted LEFT JOIN outside USING (doc)
"""

BENCHMARK_HITS_SQL = f"""
WITH {_TEXTS_CTE}, {_words_cte(_terms_sql("body"))},
windows AS MATERIALIZED (
    SELECT DISTINCT item, least(len(terms), 13) AS width, terms[start:start + 12] AS phrase
    FROM (
        SELECT *, unnest(range(1, greatest(len(terms) - 12, 1) + 1)) AS start
        FROM (SELECT item_id::VARCHAR AS item, {_terms_sql("text")} AS terms FROM benchmark)
        WHERE len(terms) > 0)),
passages AS (
    SELECT doc, place, terms[1:width] AS phrase
    FROM (
        SELECT doc, place, list(word) OVER ahead AS terms,
            unnest((SELECT list(DISTINCT width) FROM windows)) AS width
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING))),
hits AS (
    SELECT doc, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (
        SELECT doc, item, unnest(range(place, place + width)) AS hit
        FROM passages JOIN windows USING (phrase))
    GROUP BY doc)
SELECT doc_id, len({_terms_sql("body")}) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM texts LEFT JOIN hits USING (doc)
"""
