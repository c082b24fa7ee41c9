"""Brute-force DuckDB SQL reference queries for the exact parts of the corpus jobs' results."""

import string

_WORD = r"[^\x20\x09-\x0D]+"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
)
_WORDS = f"regexp_extract_all({_TEXT}, '{_WORD}')"
_LOWER_WORDS = f"regexp_extract_all({_LOWER_TEXT}, '{_WORD}')"

TEXT_COUNTS = f"""
WITH texts AS (SELECT doc_id, {_TEXT} AS text, {_WORDS} AS words FROM documents),
places AS (SELECT doc_id, words, unnest(range(1, len(words) - 6)) AS place FROM texts),
repeats AS (
    SELECT doc_id, place FROM places
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(words[place:place + 7], ' ')) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS word FROM repeats) GROUP BY doc_id),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda l: regexp_matches(l, '{_WORD}')) lines
    FROM texts)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 3, 2)),
                                   lambda i: array_to_string(words[i : i + 4], ' '))) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes s ON s.doc_id = a JOIN sizes t ON t.doc_id = b
    WHERE 100 * shared >= 75 * (s.n + t.n - shared)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
"""
