"""DuckDB reference SQL for the results in `queries` that have a single correct answer."""

import string

from moderato.llm.frames import WORD_PATTERN

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size, doc_id = keep_id AS kept,
    sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS lowered FROM documents) WINDOW equals AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(least(len(words), greatest(len(words) - 4, 1))), lambda n: array_to_string(words[n + 1 : n + 5], ' ')
    )) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '{WORD_PATTERN}') AS words FROM documents)
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other_id) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""

BASE_RULES = f"""
WITH parsed AS MATERIALIZED (
    SELECT doc_id, text, regexp_extract_all(text, '{WORD_PATTERN}') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '{WORD_PATTERN}')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
windows AS (
    SELECT doc_id, unnest(starts) AS start,
        unnest(list_transform(starts, lambda n: array_to_string(words[n : n + 7], ' '))) AS wording
    FROM (SELECT *, range(1, len(words) - 6) AS starts FROM parsed)
),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[ \\t-\\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM parsed LEFT JOIN repeats USING (doc_id)
"""
