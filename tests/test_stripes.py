"""Pair counts are aggregated in smaller matrix stripes as the number of counting tasks grows."""

import pytest

from screenpick.matrix.blocks import Block
from screenpick.matrix.pairs import pair_sums
from screenpick.matrix.tiling import MatrixSize

TASK_ROWS = 4_000


@pytest.mark.parametrize("n_tasks", [3, 8])
def test_cells_aggregated_per_task_do_not_grow_with_user_count(spark, n_tasks):
    session = spark.newSession()
    n_rows = n_tasks * TASK_ROWS
    session.conf.set("spark.screenpick.task_rows", TASK_ROWS)
    members = session.range(n_rows).selectExpr("id div 50 AS group", "id % 50 AS id")
    matrix = pair_sums(members, MatrixSize(n_rows, n_rows // 50, 50))
    counts = [
        Block.join([block]).values[0] for block in matrix.blocks.toArrow()["block"]
    ]
    assert sum(map(len, counts)) == 2_500 and all(
        (stripe == n_rows // 50).all() for stripe in counts
    )
    assert n_tasks * max(map(len, counts)) < 1.5 * TASK_ROWS
