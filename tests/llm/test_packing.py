import random
import zlib
from itertools import accumulate
from math import ceil

import numpy as np
import pytest
from tokenizers import Tokenizer

from screenpick.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from screenpick.llm.queries import PACKING_VOCABULARY, packed_pieces
from screenpick.llm.tokenizing import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    frame,
    generate_words,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from tests.support import group_by_first_column, rows


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(PACKING_VOCABULARY)


def build_reference_chunks(records, vocabulary, capacity):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    for doc_id, text in records:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            yield doc_id, chunk_index, start, min(
                capacity, len(token_ids) - start
            ), token_ids[start : start + capacity].tobytes()


def check_and_count_sequence_tokens(chunks, capacity):
    """Return the token count of each sequence, asserting that its chunks are contiguous and fit within capacity."""
    token_counts = []
    for spans in group_by_first_column(
        chunks.select("sequence_id", "offset", "length")
    ).values():
        *starts, total = accumulate((length for _, length in spans), initial=0)
        assert [offset for offset, _ in spans] == starts and total <= capacity
        token_counts.append(total)
    return token_counts


def test_best_fit_chooses_tightest_bin_over_first_bin():
    bins, starts = best_fit_decreasing(np.array([1, 5, 7, 4, 3]), capacity=11)
    assert (bins.tolist(), starts.tolist()) == ([1, 1, 0, 0, 1], [8, 0, 0, 7, 5])
    assert best_fit_decreasing(np.array([8, 5, 4, 1]), capacity=10)[0].tolist() == [
        0,
        1,
        1,
        1,
    ]


def test_sample_documents_pack_losslessly_and_near_optimally(
    spark, medium_dir, vocabulary
):
    chunks = packed_pieces(spark, medium_dir)
    expected = build_reference_chunks(
        read_column_by_doc_id(medium_dir, "documents", "text").items(),
        vocabulary,
        2_048,
    )
    assert rows(chunks.drop("sequence_id", "offset")) == sorted(
        (*row[:4], zlib.crc32(row[4])) for row in expected
    )
    token_counts = check_and_count_sequence_tokens(chunks, 2_048)
    assert len(token_counts) <= 1.005 * ceil(sum(token_counts) / 2_048)


def test_preserves_edge_case_rows_with_small_partitions_and_deep_merge_tree(
    spark, vocabulary
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(20_000, seed=1)),
        *("a " * n for n in (62, 63, 64, 127)),
    ]
    texts += ["a " * rng.randrange(50) for _ in range(200)]
    records = [(n % 150 or None, text) for n, text in enumerate(texts)]
    docs = with_conflicting_columns(frame(spark, records + records[:9])).repartition(7)
    chunks = pack_documents(
        docs, vocabulary, PackingConfig(capacity=64, partition_items=40)
    )
    expected = sorted(
        build_reference_chunks(records + records[:9], vocabulary, 64), key=repr
    )
    assert sorted(rows(chunks.drop("sequence_id", "offset")), key=repr) == expected
    chunks_by_sequence = group_by_first_column(
        chunks.select("sequence_id", "offset", "ids")
    )
    sequences = rows(assemble_sequences(chunks))
    assert [
        sum(lengths) for *_, lengths in sequences
    ] == check_and_count_sequence_tokens(chunks, 64)
    assert all(
        token_ids == b"".join(chunk for _, chunk in chunks_by_sequence[sequence_id])
        for sequence_id, token_ids, *_ in sequences
    )


def test_merges_underfull_bins_across_partitions(spark, vocabulary):
    docs = spark.range(16, numPartitions=16).selectExpr(
        "id AS doc_id", "repeat('a ', 7) AS text"
    )
    assert check_and_count_sequence_tokens(
        pack_documents(
            docs, vocabulary, PackingConfig(capacity=128, partition_items=2)
        ),
        128,
    ) == [128]


def test_length_sorted_input_packs_near_optimally(spark, vocabulary):
    docs = spark.range(16_000, numPartitions=16).selectExpr(
        "id AS doc_id", "repeat('a ', int(id / 80)) AS text"
    )
    token_counts = check_and_count_sequence_tokens(
        pack_documents(
            docs, vocabulary, PackingConfig(capacity=256, partition_items=4_000)
        ),
        256,
    )
    assert len(token_counts) <= 1.005 * ceil(sum(token_counts) / 256)
