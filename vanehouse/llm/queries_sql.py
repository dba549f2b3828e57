"""Simple DuckDB SQL reference implementations of the exact corpus queries."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1 : i + 5], ' ')
        FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM split
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, there FROM reach JOIN links ON reached = here
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id)
    USING (doc_id)
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), rated AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM keyed LEFT JOIN shared USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM rated GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words,
        least(len(words), 13) AS size
    FROM benchmark
), texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC_WORD_PATTERN}) AS words FROM documents
), windows AS (
    SELECT item_id, unnest([
        array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)
    ]) AS phrase
    FROM items WHERE size > 0
), stretches AS (
    SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start, unnest([
        array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)
    ]) AS phrase
    FROM texts JOIN (SELECT DISTINCT size FROM items) ON size BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM stretches JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# Covers the counts in ``rule_verdicts``. Its outlier checks use sketches that SQL cannot reproduce.
RULE_COUNTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 4)) AS start,
        unnest([array_to_string(words[i + 1 : i + 5], ' ') FOR i IN range(len(words) - 4)])
            AS phrase
    FROM split
), repeated AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM repeated GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(coalesce(array_to_string(words, ''), '')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
