"""Compare the corpus queries with reference SQL on sample, edge-case and empty tables."""

import zlib
from collections import Counter
from math import log10

import pyarrow as pa
import pytest

from screenpick.llm import queries, queries_sql
from tests.llm.support import run_sql, spaced_words, read_column_by_doc_id
from tests.support import assert_tables_equal, rows

CORPUS_FIXTURES = ["small_dir", "odd_corpus", "empty_corpus"]

EXPECTED_SQL = {
    queries.exact_duplicate_groups: queries_sql.EXACT_DUPLICATE_GROUPS,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.jaccard_classes: queries_sql.JACCARD_CLASSES,
    queries.benchmark_overlap: queries_sql.BENCHMARK_OVERLAP,
}


@pytest.mark.parametrize("query", EXPECTED_SQL)
@pytest.mark.parametrize("data", CORPUS_FIXTURES)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    assert_tables_equal(
        query(spark, data_dir).toArrow(), run_sql(EXPECTED_SQL[query], data_dir)
    )


@pytest.mark.parametrize("data", CORPUS_FIXTURES)
def test_word_counts_and_base_scores_match_sql_and_python_references(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    held_out_ids = [
        doc_id
        for doc_id in read_column_by_doc_id(data_dir, "documents", "text")
        if zlib.crc32(b"%d" % doc_id) % 7 == 2
    ]
    held_out_table = pa.table({"doc_id": pa.array(held_out_ids, pa.int64())})
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    assert_tables_equal(
        scores.drop_columns("score"),
        run_sql(
            queries_sql.WORD_FREQUENCY_SCORES, data_dir, held_out_ids=held_out_table
        ),
    )
    assert all(-1e9 < score < 0 for score in scores["score"].to_pylist())

    tokens_by_doc = {
        doc_id: [*spaced_words(text), ""]
        for doc_id, text in read_column_by_doc_id(data_dir, "documents", "text").items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if doc_id not in held_out_ids
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        sum(
            log10((counts[token] + 1) / smoothed_total)
            for token in tokens_by_doc[doc_id]
        )
        for doc_id in scores["doc_id"].to_pylist()
    ]
    assert scores["base_score"].to_pylist() == pytest.approx(expected)


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
@pytest.mark.parametrize("data", CORPUS_FIXTURES[1:])
def test_every_edge_case_text_is_scored(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    scores = rows(query(spark, data_dir))
    assert [row[0] for row in scores] == sorted(
        read_column_by_doc_id(data_dir, "documents", "text")
    )
    assert all(0 <= score <= 1 for _, _, score, _ in scores)


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.personal_data_report])
def test_empty_table_returns_no_rows(spark, empty_corpus, query):
    assert not query(spark, empty_corpus).collect()
