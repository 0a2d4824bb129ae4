"""Test that sums over mostly unique pairs are computed once per pair and unpacked in small chunks of rows."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from screenpick.matrix.blocks import Block
from screenpick.matrix.pairs import pair_sums
from screenpick.matrix.tiling import MatrixSize
from screenpick.operators import minhash
from tests.support import rows

RUN_ROWS = 500


@pytest.mark.parametrize("n_ids", [1_000, 10_000])
def test_unpacked_chunk_size_is_bounded_regardless_of_id_count(spark, n_ids):
    session = spark.newSession()
    session.conf.set("spark.screenpick.run_rows", RUN_ROWS)
    members = session.range(n_ids).selectExpr("id div 4 AS group", "id")
    matrix = pair_sums(members, MatrixSize(n_ids, n_ids // 4, n_ids))

    def is_complete_row_in_bounded_chunk(block):
        return (np.bincount(block.rows)[block.rows] == 4) & (
            len(block.rows) < 2 * RUN_ROWS
        )

    cells = matrix.to_cells("a", "b", "n", keep=is_complete_row_in_bounded_chunk)
    assert sorted(rows(cells)) == [
        (a, a // 4 * 4 + n, 1) for a in range(n_ids) for n in range(4)
    ]


def test_chunked_totals_match_single_block_total():
    rng = np.random.default_rng(0)
    blocks = [
        Block.of(
            *rng.integers(-20, 20, (2, 100)), *rng.integers(0, 2**40, (2, 100)) * 1.0
        )
        for _ in range(30)
    ]
    chunks = list(Block.totals(blocks, 250, lambda ids: ids % 7))
    cells = [cell for chunk in chunks for cell in zip(*chunk.cells(), strict=True)]
    assert len(chunks) == 7 and sorted(cells) == sorted(
        zip(*Block.total(blocks, 250).cells(), strict=True)
    )


def test_ascending_pairs_are_complete_across_large_group_slices(tiled):
    groups = [range(-30, 30), range(0, 40, 3), [5, 2**62], [7]]
    members = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    members = tiled.createDataFrame(members, "group bigint, id bigint")
    cells = pair_sums(
        members, MatrixSize.of(members, "group", "id"), ascending=True
    ).to_cells("a", "b", "n")
    expected = Counter(pair for group in groups for pair in combinations(group, 2))
    assert sorted(rows(cells)) == sorted((*pair, n) for pair, n in expected.items())


def test_minhash_candidates_exclude_self_pairs_and_duplicates(spark, monkeypatch):
    candidate_matrices = []

    def pair_sums_spy(*args, **kwargs):
        candidate_matrices.append(pair_sums(*args, **kwargs))
        return candidate_matrices[-1]

    monkeypatch.setattr(minhash, "pair_sums", pair_sums_spy)
    sets = {1: range(20), 2: range(21), 3: range(100, 120)}
    members = spark.createDataFrame(
        [(n, element) for n in sets for element in sets[n]], "id bigint, element bigint"
    )
    assert rows(minhash.find_similar_sets(members, 0.8, 20)) == [(1, 2, 20, 20 / 21)]
    assert rows(candidate_matrices[0].to_cells("a", "b", "n").drop("n")) == [(1, 2)]
