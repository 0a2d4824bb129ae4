"""The routed sparse product, for scores that exist only where a row's features lead.

Rows are dealt into shards and shuffled once. A shard gets the whole model rows of just its own features, or the
model by broadcast if that is small. It adds up only the terms that there are, so its work follows the filled cells
and not the number of candidates. Routed rows stream past in bounded parts, however many a shard needs.

All functions take the signals of :mod:`screenpick.matrix.signals`. The first one scores, and any may mark.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screenpick.matrix.blocks import Block
from screenpick.matrix.routing import Shards
from screenpick.matrix.signals import (
    Signal,
    union_entries,
    map_tiles,
    materialize_models,
)
from screenpick.matrix.tile import (
    SPARSE_CELL_COST,
    TileEntries,
    distinct_row_ids,
    held,
    is_marked,
    top_k_sparse,
)
from screenpick.matrix.tiling import TaskLimits, MatrixSize
from screenpick.operators.joins import hint_shuffle_join


def positive_scores(signals: Sequence[Signal], size: MatrixSize) -> DataFrame:
    """``(row, col, score)`` of every unmarked candidate whose score is above 0, in no order."""
    return _map_sums(
        signals, size, Shards.by_hash, None, lambda sums, cells: sums.cells(cells), {}
    )


def rank_positive(
    signals: Sequence[Signal],
    size: MatrixSize,
    k: int | None,
    *,
    decimals: int | None = None,
    least: float = 0.0
) -> DataFrame:
    """``(row, col, score, rank)`` of each row's ``k`` best unmarked candidates with a positive score from ``least``.

    They are ordered by score, compared at ``decimals`` if given, and then by id. With ``k=None`` all are ranked,
    and the partitions come in order of row and rank.
    """

    def best(sums: Block, cells: np.ndarray) -> list:
        cells = cells[sums.values[0, cells] >= least]
        order, rank = top_k_sparse(sums.rows[cells], sums.values[0, cells], k, decimals)
        return [*sums.cells(cells[order]), rank]

    return _map_sums(
        signals,
        size,
        Shards.by_hash if k else Shards.by_range,
        k,
        best,
        {"rank": "int"},
    )


def _map_sums(
    signals: Sequence[Signal],
    size: MatrixSize,
    deal: Callable[[DataFrame, str, int], Shards],
    k: int | None,
    pick: Callable[[Block, np.ndarray], list],
    more_fields: dict[str, str],
) -> DataFrame:
    """What ``pick`` makes of the sums of some whole rows, and of the positions of the positive and unmarked ones."""
    signals, limits = materialize_models(signals), TaskLimits.of(
        signals[0].entries.sparkSession
    )
    weight = signals[0].role.scores[:1]
    marking = [number for number, signal in enumerate(signals) if signal.marks]
    part_cells = limits.panel_cells // SPARSE_CELL_COST

    def work(table: pa.Table, parts: Iterator[tuple[int, Block]]) -> Iterator[list]:
        row_ids = distinct_row_ids(table)
        entries = TileEntries.of(table, [0], weight, row_ids)
        marks = TileEntries.of(table, marking, [], row_ids)
        for sums in _iter_row_sums(
            entries, row_ids, Block.runs((part for _, part in parts), part_cells)
        ):
            start = np.searchsorted(row_ids, sums.row_ids[0])
            marked = is_marked(sums, marks.between(start, start + len(sums.row_ids)))
            yield pick(sums, np.flatnonzero((sums.values[0] > 0) & ~marked))

    shards = deal(
        union_entries(signals),
        "row",
        limits.tasks(max(size.cells, _max_buffered_scores(signals[0], size, k))),
    )
    fields = {"row": "bigint", "col": "bigint", "score": "double", **more_fields}
    return map_tiles(shards, [(0, signals[0].model.filled_cells())], work, fields)


def _max_buffered_scores(signal: Signal, size: MatrixSize, k: int | None) -> int:
    """A bound on the scores that the shards return or, if the model reaches them in parts, have to add up."""
    width = signal.model.shape.cols
    if signal.model.broadcast:
        return size.rows * min(k or width, width)
    lengths = signal.model.strips(bare=True).selectExpr(
        "feature", "size(cols) AS length"
    )
    terms = (
        union_entries([signal])
        .groupBy("feature")
        .count()
        .join(hint_shuffle_join(lengths), "feature")
    )
    return min(
        int(terms.selectExpr("coalesce(sum(double(count) * length), 0)").first()[0]),
        size.rows * width,
    )


def _iter_row_sums(
    entries: TileEntries, row_ids: np.ndarray, models: Iterator[Block]
) -> Iterator[Block]:
    """The final sums of runs of consecutive rows. They are held together only if the model has several parts."""
    partials = (held(model, model.col_ids).sums(entries, row_ids) for model in models)
    first = next(partials, ())
    second = next(partials, None)
    if second is None:
        yield from first
        return
    total = Block.merge([])._replace(row_ids=row_ids)
    for partial in chain([first, second], partials):
        total = Block.merge([total, *partial]).summed()
    yield total
