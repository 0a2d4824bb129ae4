"""Sums over pairs of ids that co-occur in a group, without materializing a row per pair and group.

Each task takes a bounded partition of the groups and sums their pairs locally, one batch of groups at a time.
The partial sums are then tree-aggregated. An id that appears in most groups is not a hot key, because its groups are
distributed across all tasks. Very large groups are split into slices, and the slice pairs go to different tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from screenpick.functions.numbers import hash_bucket
from screenpick.matrix.blocks import PARTIAL_BLOCK_SCHEMA, Block, Matrix, hash_partition
from screenpick.matrix.tiling import (
    TaskLimits,
    MatrixSize,
    explode_range,
    rebatch_on_key_boundaries,
)

# Weight column names for the left and right id of a pair. None means a weight of 1.
Weights = tuple[str | None, str | None]
COUNT: Weights = (None, None)

# Number of pairs a task holds in memory at once, and number of pairs that cost as much as reading one row.
_PAIRS_PER_STEP = 1_000_000
_PAIRS_PER_ROW = 64

_GROUP_KEYS = ("group", "piece")


def pair_sums(
    members: DataFrame,
    shape: MatrixSize,
    sums: Sequence[Weights] = (COUNT,),
    *,
    ascending: bool = False,
) -> Matrix:
    """Build a co-occurrence matrix whose cell (a, b) sums a's weight times b's over the groups containing both.

    ``members`` has one row per ``group`` and ``id``, both bigint, plus the weight columns named in
    ``sums``. Optional boolean columns ``as_row`` and ``as_col`` control which side of a pair a member
    can appear on. ``shape`` describes the group-by-id matrix. Pairs that share no group have no cell, and
    each result row is contained in a single block. With ``ascending``, only pairs with a < b are generated.
    """
    limits = TaskLimits.of(members.sparkSession)
    defaults = {"as_row": True, "as_col": True, "piece": 0}
    members = members.withColumns(
        {name: lit(defaults[name]) for name in defaults if name not in members.columns}
    )
    workload = shape.cells
    n_pairs = shape.cells * shape.cols
    if shape.cols > limits.group_slice:
        members, n_pairs = _slice_large_groups(members, limits.group_slice)
        workload = max(workload, n_pairs // _PAIRS_PER_ROW)
    n_cells = min(n_pairs, shape.cols**2)
    n_tasks, n_stripes = limits.tasks(workload), limits.tasks(
        n_cells, limits.block_cells
    )
    if n_cells <= limits.panel_cells:
        # For a matrix this small, every task emits nearly all cells, so more tasks require smaller stripes.
        n_stripes = max(
            n_stripes, limits.tasks(min(n_pairs, n_cells * min(n_tasks, limits.fan_in)))
        )
    # If pairs repeat but their totals do not fit in task memory, use a single batch.
    # Otherwise every batch would shuffle the same cells again.
    batch_rows = workload if limits.panel_cells < n_cells < n_pairs else limits.run_rows

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = rebatch_on_key_boundaries(batches, _GROUP_KEYS, batch_rows)
        part = TaskContext.get().partitionId()
        blocks = (
            block
            for run in runs
            for block in _partial_sums(run, sums, n_stripes, ascending)
        )
        for stripe, encoded in _combine_and_encode_blocks(
            blocks, limits.panel_cells, n_cells
        ):
            yield pa.record_batch(
                {"part": [part], "stripe": [stripe], "block": [encoded]}
            )

    partials = (
        members.repartition(n_tasks, *_GROUP_KEYS)
        .sortWithinPartitions(*_GROUP_KEYS)
        .mapInArrow(sum_partition, PARTIAL_BLOCK_SCHEMA)
    )
    # When few pairs repeat, a stripe's partial blocks are small enough to skip tree aggregation.
    n_parts = min(n_tasks, n_pairs // (n_stripes * limits.block_cells) + 1)
    return Matrix.from_partials(
        partials, n_parts, n_stripes, MatrixSize(n_cells, shape.cols, shape.cols)
    )


def _slice_large_groups(members: DataFrame, slice_size: int) -> tuple[DataFrame, int]:
    """Split each large group into one ``piece`` per pair of slices; also return the number of pairs."""
    group_sizes = members.groupBy("group").agg(
        expr(f"int(ceil(count(*) / {slice_size})) AS n_slices"),
        expr("double(count_if(as_row)) * count_if(as_col) AS n_pairs"),
    )
    max_slices, n_pairs = group_sizes.selectExpr(
        "coalesce(max(n_slices), 1)", "coalesce(sum(n_pairs), 0)"
    ).first()
    if max_slices == 1:
        return members, int(n_pairs)
    large_groups = group_sizes.where("n_slices > 1").select("group", "n_slices")
    sliced = members.join(large_groups, "group").select(
        "*",
        hash_bucket("id", col("n_slices")).alias("own"),
        explode_range(col("n_slices")).alias("other"),
    )
    rows = sliced.where("as_row").withColumns(
        {"piece": expr("own * n_slices + other"), "as_col": lit(False)}
    )
    cols = sliced.where("as_col").withColumns(
        {"piece": expr("other * n_slices + own"), "as_row": lit(False)}
    )
    replicated = rows.unionByName(cols).select(members.columns)
    return members.join(large_groups, "group", "left_anti").unionByName(
        replicated
    ), int(n_pairs)


def _combine_and_encode_blocks(
    blocks: Iterable[tuple[int, Block]], max_cells: int, n_cells: int
) -> Iterator[tuple[int, bytes]]:
    """Encode a task's blocks, pre-aggregating by stripe if the matrix's ``n_cells`` fit within ``max_cells``."""
    if n_cells > max_cells:
        yield from ((stripe, block.encode()) for stripe, block in blocks)
        return
    totals = {}
    for stripe, stripe_blocks in groupby(blocks, lambda item: item[0]):
        previous = [Block.decode(totals[stripe])] if stripe in totals else []
        totals[stripe] = (
            Block.merge([*previous, *(block for _, block in stripe_blocks)])
            .summed()
            .encode()
        )
    yield from totals.items()


def _partial_sums(
    share: pa.RecordBatch, sums: Sequence[Weights], n_stripes: int, ascending: bool
) -> Iterator[tuple[int, Block]]:
    """Yield ``(stripe, block)`` pair sums for a batch of complete groups. Each block's rows belong to one stripe."""
    columns = {
        name: share[name].to_numpy(zero_copy_only=False) for name in share.column_names
    }
    ids, id_codes = np.unique(columns["id"], return_inverse=True)
    group = np.unique(columns["group"], return_inverse=True)[1]
    if columns["piece"].any():
        group = np.unique(
            group * (int(columns["piece"].max()) + 1) + columns["piece"],
            return_inverse=True,
        )[1]

    right_idx = np.flatnonzero(columns["as_col"])
    keys = group * len(ids) + id_codes
    right_idx = right_idx[np.argsort(keys[right_idx])]
    group_size = np.bincount(group[right_idx], minlength=group.max() + 1)
    group_end = np.cumsum(group_size)
    n_matches = (
        group_end[group] - np.searchsorted(keys[right_idx], keys, "right")
        if ascending
        else group_size[group]
    )
    right_codes = id_codes[right_idx]

    stripe = hash_partition(ids, n_stripes).astype(np.int64)[id_codes]
    left_idx = np.flatnonzero(columns["as_row"] & (n_matches > 0))
    left_idx = left_idx[np.argsort(stripe[left_idx] * len(ids) + id_codes[left_idx])]
    chunk_ids = stripe[left_idx] + np.cumsum(n_matches[left_idx]) // _PAIRS_PER_STEP

    for left_chunk in filter(
        len, np.split(left_idx, np.flatnonzero(np.diff(chunk_ids)) + 1)
    ):
        match_counts = n_matches[left_chunk]
        ends = np.cumsum(match_counts)
        match_idx = np.arange(ends[-1]) + np.repeat(
            group_end[group[left_chunk]] - ends, match_counts
        )
        values = np.ones((len(sums), len(match_idx)))
        for value, (left_weight, right_weight) in zip(values, sums, strict=True):
            if left_weight:
                value *= np.repeat(columns[left_weight][left_chunk], match_counts)
            if right_weight:
                value *= columns[right_weight][right_idx[match_idx]]
        left_codes, rows = np.unique(id_codes[left_chunk], return_inverse=True)
        terms = Block(
            ids[left_codes],
            np.repeat(rows, match_counts),
            ids,
            right_codes[match_idx],
            values,
        )
        yield int(stripe[left_chunk[0]]), terms.summed()
