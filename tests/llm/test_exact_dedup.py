from collections import defaultdict
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest

from screenpick.llm.exact_dedup import (
    BucketDirectory,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    lowercase_ascii,
    generate_words,
    with_conflicting_columns,
)
from tests.support import rows

RECORDS = list(
    enumerate(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(generate_words(20, seed=n % 150)) for n in range(400)),
        ]
    )
)


def brute_force_exact_duplicates(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[lowercase_ascii(text)].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_splits_only_overflowing_buckets_and_grows_the_directory():
    directory = BucketDirectory.of([0b10, 0b11]).split(
        np.array([1, 1, 1, 1, 9, 9, 1, 1]), capacity=10
    )
    assert directory.buckets.tolist() == [*[0b10] * 4, 0b1100, 0b1101, 0b111, 0b111]
    assert BucketDirectory.of(
        set(directory.buckets.tolist())
    ).local_depths.tolist() == [1, 1, 1, 1, 3, 3, 2, 2]


@pytest.mark.parametrize("hash_bits", [63, 2])
def test_duplicate_groups_are_exact_across_batches_bucket_splits_and_hash_collisions(
    spark, tmp_path, hash_bits
):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=2_000, hash_bits=hash_bits)

    first_batch = RECORDS[::3]
    second_batch = [record for record in RECORDS if record[0] % 3]
    already_indexed = {
        doc_id: lowercase_ascii(text)
        in {lowercase_ascii(text) for _, text in first_batch}
        for doc_id, text in second_batch
    }
    assert rows(open_index().insert(frame(spark, first_batch), "early")) == [
        (*row, False) for row in brute_force_exact_duplicates(first_batch)
    ]
    expected = [
        (*row, already_indexed[row[0]])
        for row in brute_force_exact_duplicates(RECORDS)
        if row[0] % 3
    ]
    assert rows(open_index().insert(frame(spark, second_batch), "late")) == expected
    assert len(open_index().pages()) > 8


def test_insert_is_atomic_and_rewrites_only_the_affected_bucket(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path))
    duplicate_df = frame(spark, [(1_000, "A B")])
    index.insert(frame(spark, RECORDS), "first")
    with patch("screenpick.sources.files.move", side_effect=OSError), pytest.raises(
        OSError
    ):
        index.insert(duplicate_df, "second")
    assert [row[:4] for row in rows(index.insert(duplicate_df, "second"))] == [
        (1_000, 1_000, 2, True)
    ]
    assert sorted(version[:8] for version in index.pages().values()) == [
        *["00000000"] * 7,
        "00000001",
    ]


def test_insert_is_idempotent_even_after_later_batches(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path))
    records = [(1, "a"), (2, "A"), (3, "b")]
    first_result = rows(index.insert(frame(spark, records), "first"))
    assert rows(index.insert(frame(spark, records), "first")) == first_result
    assert [
        row[:4] for row in rows(index.insert(frame(spark, [(4, "a")]), "second"))
    ] == [(4, 4, 3, True)]
    assert (
        rows(index.insert(frame(spark, records), "first"))
        == first_result
        == [(*row, False) for row in brute_force_exact_duplicates(records)]
    )


def test_large_duplicate_group_is_preaggregated_to_one_entry_per_batch(spark, tmp_path):
    docs = spark.range(30_000, numPartitions=3).selectExpr(
        "id AS doc_id", "'the same' AS text"
    )
    result = TextIndex(spark, str(tmp_path)).insert(docs, "all")
    assert rows(result.groupBy("keep_id", "group_size").count()) == [
        (29_999, 30_000, 30_000)
    ]
    assert spark.read.parquet(f"{tmp_path}/00000000-*/pages/*").count() == 3


def test_handles_duplicate_and_null_ids_and_preserves_extra_columns(spark):
    records = [(1, "a"), (1, "a"), (2, "A"), (2, "A"), (3, "a"), (3, "b"), (None, "a")]
    docs = with_conflicting_columns(frame(spark, records))
    assert [row[:4] for row in rows(find_exact_duplicates(docs))] == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
    ]
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated) == rows(
        with_conflicting_columns(frame(spark, [(2, "A"), (3, "b"), (None, "a")]))
    )
