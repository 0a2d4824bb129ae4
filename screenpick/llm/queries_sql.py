"""Naive DuckDB SQL reference queries that produce the expected results of :mod:`screenpick.llm.queries`."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_TOKENS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, partition_key: str, ngram_size: int) -> str:
    """Build SQL that explodes ``words`` into a 1-based position ``place``, word count ``n`` and n-gram ``run``."""
    return f"""(
    SELECT *, list(word) OVER (PARTITION BY {partition_key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING) run
    FROM (SELECT {partition_key}, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {table}))"""


EXACT_DUPLICATE_GROUPS = f"""WITH texts AS (SELECT doc_id, {_LOWERCASE_TEXT_SQL} AS lowered FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(lowered) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY lowered)"""


def _jaccard_components_sql(threshold_pct: int) -> str:
    return f"""WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_TOKENS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM {_ngrams_sql("texts", "doc_id", 4)} WHERE len(run) = least(n, 4)),
sets AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
members AS MATERIALIZED (FROM shingles JOIN sets USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS reached, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= {threshold_pct} * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents UNION SELECT doc_id, other FROM reach JOIN links USING (reached))
SELECT doc_id, size AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)"""


NEAR_DUPLICATE_GROUPS = (
    f"SELECT *, doc_id = component_id AS kept FROM ({_jaccard_components_sql(80)})"
)

JACCARD_CLASSES = _jaccard_components_sql(85)

BENCHMARK_OVERLAP = f"""WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM documents),
items AS (SELECT row_number() OVER () AS line, item_id::VARCHAR AS item, {_ALPHANUMERIC_TOKENS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item, len(run) AS width, array_to_string(run, ' ') AS phrase
    FROM {_ngrams_sql("items", "line, item", 10)} WHERE len(run) = least(n, 10)),
tried AS (
    SELECT doc_id, place, array_to_string(run[1 : width], ' ') AS phrase
    FROM {_ngrams_sql("texts", "doc_id", 10)}, (SELECT DISTINCT width FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(place, place + width)) AS hit FROM tried JOIN windows USING (phrase)),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
           coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '') AS listed
    FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_hit, n_items, sha256(listed) AS items_sha256, n_hit > 0 AS contaminated
FROM texts JOIN found USING (doc_id)"""

# Covers every column of the language model scores except the learned score.
WORD_FREQUENCY_SCORES = f"""WITH tokens AS (
    SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out, unnest(list_append({_WHITESPACE_TOKENS_SQL}, '')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n"""
