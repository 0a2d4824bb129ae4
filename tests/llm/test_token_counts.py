from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from tokenizers import Tokenizer

from screenpick.llm.token_counts import (
    TOTALS_SCHEMA,
    TokenRollup,
    count_tokens,
    deletion_delta,
    inserted,
    update_delta,
)
from screenpick.llm.tokenizing import Vocabulary
from screenpick.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

TEXTS = [*EDGE_CASE_TEXTS, " ".join(generate_words(50_000, seed=1))]
DOCS = [
    (n % 20 or None, text, [None, "en"][n % 2], [None, "web", "books"][n % 3])
    for n, text in enumerate(TEXTS * 2)
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counts(spark, vocabulary):
    return materialize(
        count_tokens(with_conflicting_columns(frame(spark, DOCS)), vocabulary)
    )


def aggregate_token_counts(counts):
    return rows(
        counts.groupBy("source", "lang", "tokenizer").agg(
            count("*"), F.sum("n_tokens"), F.sum("n_bytes")
        )
    )


def test_per_row_counts_match_reference_tokenizer(counts, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = [
        (
            doc_id,
            source,
            lang,
            len(tokenizer.encode(text or "", add_special_tokens=False)),
            len((text or "").encode()),
        )
        for doc_id, text, lang, source in DOCS
    ]
    assert sorted(rows(counts.drop("tokenizer")), key=repr) == sorted(
        expected, key=repr
    )


def test_incremental_inserts_updates_and_deletes_match_full_recount(
    spark, counts, tmp_path
):
    rollup = TokenRollup(spark, str(tmp_path))
    web_counts = counts.where("source = 'web'")
    is_books = expr("source <=> 'books'")
    updated_counts = web_counts.withColumns(
        {"n_tokens": col("n_tokens") + 3, "lang": lit("de"), "tokenizer": lit("newer")}
    )
    assert not rows(rollup.totals())
    batches = {
        "2024/a b": inserted(counts),
        2: update_delta(web_counts, updated_counts),
        "3": deletion_delta(counts.where(is_books)),
    }
    assert all(
        rollup.commit(changes, batch_id) for batch_id, changes in batches.items()
    )
    assert not any(
        TokenRollup(spark, str(tmp_path)).commit(changes, batch_id)
        for batch_id, changes in batches.items()
    )
    assert rollup.commit(inserted(counts.limit(0)), "empty")
    assert rollup.batch_ids() == ["2024/a b", "2", "3", "empty"]
    assert rows(rollup.totals()) == aggregate_token_counts(
        counts.where("source IS NULL").union(updated_counts)
    )
    assert rows(rollup.totals(as_of="2024/a b")) == aggregate_token_counts(counts)


def test_interrupted_or_invalid_commit_leaves_rollup_unchanged(spark, counts, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    with patch(
        "screenpick.sources.files.move", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        rollup.commit(inserted(counts), 1)
    assert rollup.commit(inserted(counts), 1)
    with pytest.raises(ValueError, match="never added"):
        rollup.commit(deletion_delta(counts.union(counts)), 2)
    assert rollup.batch_ids() == ["1"] and rows(
        rollup.totals()
    ) == aggregate_token_counts(counts)


def test_streaming_batch_replay_is_idempotent(spark, counts, tmp_path):
    inserted(counts).write.parquet(f"{tmp_path}/changes")
    rollup = TokenRollup(spark, f"{tmp_path}/totals")
    writer = (
        spark.readStream.schema(TOTALS_SCHEMA)
        .load(f"{tmp_path}/changes")
        .writeStream.foreachBatch(rollup.commit)
    )
    for checkpoint in ("first", "lost"):
        writer.option("checkpointLocation", f"{tmp_path}/{checkpoint}")
        writer.trigger(availableNow=True).start().awaitTermination()
    assert rows(rollup.totals()) == aggregate_token_counts(counts)


def test_totals_match_reference_tokenizer_and_are_unchanged_by_empty_batch(
    spark, counts, vocabulary, tmp_path
):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    expected = {}
    for _, text, lang, source in DOCS:
        doc_counts = (
            1,
            len(tokenizer.encode(text or "", add_special_tokens=False)),
            len((text or "").encode()),
        )
        expected[source, lang] = tuple(
            map(
                sum,
                zip(doc_counts, expected.get((source, lang), (0, 0, 0)), strict=True),
            )
        )
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit(inserted(counts), "all")
    rollup.commit(inserted(count_tokens(frame(spark, []), vocabulary)), "none")
    assert {row[:2]: row[3:] for row in rows(rollup.totals())} == expected
