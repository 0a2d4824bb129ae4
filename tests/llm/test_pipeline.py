"""Corpus pipeline tests using synthetic documents."""

import pytest

import corpus_pipeline
from screenpick.llm.queries import load
from screenpick.sources.scratch import materialize
from tests.llm.support import generate_words, with_conflicting_columns, write_corpus
from tests.support import rows

CLEAN_DOC_IDS = range(100, 160)


def text(seed, *extra_words):
    return " ".join([*generate_words(120, seed), *extra_words])


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    toxic_docs = [(n, text(n, "scoundrel", "nitwit")) for n in range(20)]
    injected_docs = [
        (50, text(100).upper()),
        (200, text(101, "footer")),
        (201, text(201, text(999))),
        (102, text(102)),
    ]
    injected_docs += [(202, text(202, *generate_words(100_000, seed=5)))]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            *toxic_docs,
            *injected_docs,
            *((n, text(n)) for n in CLEAN_DOC_IDS),
            (300, None),
            (301, ""),
            (None, text(103)),
        ],
        labels=[*((n, 1, 1) for n in range(15)), *((n, 1, 0) for n in CLEAN_DOC_IDS)],
        benchmark=[(1, text(999))],
    )


def ids(docs):
    return [doc_id for (doc_id,) in rows(docs.select("doc_id"))]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted_dir):
    docs = with_conflicting_columns(load(spark, planted_dir, "documents"))
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1],
        [set(range(20)), {50, 300}, {200}, {201}],
        strict=True,
    ):
        filtered_docs = materialize(stage(spark, docs, planted_dir))
        assert filtered_docs.dtypes == docs.dtypes
        assert set(rows(filtered_docs)) == {
            row for row in rows(docs) if row[0] not in dropped_ids
        }
        docs = filtered_docs
    assert ids(
        corpus_pipeline.pack(spark, docs, planted_dir).where("piece = 0")
    ) == ids(docs)


def test_full_pipeline_packs_exactly_the_retained_documents(spark, planted_dir):
    assert ids(corpus_pipeline.run(spark, planted_dir).where("piece = 0")) == [
        *CLEAN_DOC_IDS,
        202,
        301,
        None,
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert not ids(corpus_pipeline.run(spark, empty_corpus))
