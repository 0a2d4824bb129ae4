"""Score candidates for many rows, typically movies for users, using several signals at once.

Rows are partitioned into shards. When the models are too large for one task, candidates are partitioned into
*panels*, and each row is replicated to the panels it needs. Each panel gets tiles in proportion to its load, and each
tile receives only the model rows for its own features. A task keeps only the requested output, such as the top ten
per row. Entries are never grouped by feature, so a popular feature does not become a hot key.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from screenpick.functions.numbers import hash_bucket, round_half_up
from screenpick.matrix.blocks import (
    Block,
    Matrix,
    hash_partition,
    hash_partition_column,
)
from screenpick.matrix.narrowing import NormPruning, DuplicateColumnPruning
from screenpick.matrix.routing import Shards
from screenpick.matrix.signals import (
    Signal,
    union_entries,
    map_tiles,
    materialize_models,
)
from screenpick.matrix.tile import (
    SPARSE_CELL_COST,
    Scores,
    TileStep,
    Tile,
    top_k_dense,
    expand_ranges,
    assemble_models,
    top_k_sparse,
)
from screenpick.matrix.tiling import TaskLimits, MatrixSize
from screenpick.operators.joins import broadcast_if_small, hint_shuffle_join
from screenpick.sources.scratch import materialize

ScoringRule = Callable[[Scores], Scores]
CandidateSelector = Callable[[TileStep], Iterator[list]]

_CELL_FIELDS = {"row": "bigint", "col": "bigint"}


@dataclass(frozen=True)
class Ranking:
    """Ranking of the top ``k`` candidates per row and scoring rule, or of all candidates if ``k`` is None.

    A rule maps the signals' scores to ``score`` and the ``details``. Candidates are ordered by score, rounded to
    ``decimals`` if given, then by the detail named in ``tiebreak``, both descending, and then by id.
    """

    rules: Sequence[ScoringRule]
    k: int | None
    decimals: int | None = None
    details: Sequence[str] = ()
    tiebreak: str | None = None

    @property
    def values(self) -> list[str]:
        return [*self.details, "score"]

    @property
    def fields(self) -> dict[str, str]:
        """Output column names and types. ``rule`` is the index into ``rules``."""
        return {
            "rule": "int",
            **_CELL_FIELDS,
            **dict.fromkeys(self.values, "double"),
            "rank": "int",
        }

    def best_of(self, step: TileStep) -> Iterator[list]:
        scores = step.scores()
        for rule_idx, rule in enumerate(self.rules):
            result = rule(scores)
            tiebreak = result.get(self.tiebreak)
            rows, cols, rank = top_k_dense(
                result["score"], step.marked, self.k, self.decimals, tiebreak
            )
            values = [result[name][rows, cols] for name in self.values]
            yield [
                np.full(len(rows), rule_idx),
                step.row_ids[rows],
                step.col_ids[cols],
                *values,
                rank,
            ]

    def merge(self, rankings_df: DataFrame) -> DataFrame:
        """Merge partial rankings of disjoint candidate sets into one ranking per row and rule."""
        score = (
            col("score")
            if self.decimals is None
            else round_half_up("score", self.decimals)
        )
        sort_keys = [
            score.desc(),
            *([desc(self.tiebreak)] if self.tiebreak else []),
            "col",
        ]
        ranked_df = rankings_df.withColumn(
            "rank",
            row_number().over(Window.partitionBy("row", "rule").orderBy(*sort_keys)),
        )
        return (
            ranked_df.orderBy("row", "rule", "rank")
            if self.k is None
            else ranked_df.where(f"rank <= {self.k}")
        )


class TiledSignals(NamedTuple):
    """Signal entries partitioned into tiles, with their models as full matrices or as strips across ``n_panels``."""

    signals: Sequence[Signal]
    shards: Shards
    models: Sequence[Matrix | DataFrame | None]
    n_panels: int = 1

    @classmethod
    def of(
        cls,
        signals: Sequence[Signal],
        size: MatrixSize,
        per_row: int | None,
        in_order: bool = False,
    ) -> Self:
        """Build tiles that pair every row with all candidates, sized for about ``per_row`` results (None for all)."""
        signals = materialize_models(signals)
        n_panels = count_panels([signal.model for signal in signals], size.cells)
        entries_df = union_entries(signals)
        panel_width = ceil(
            max(signal.model.shape.cols for signal in signals if signal.model)
            / n_panels
        )
        load = max(size.cells, size.rows * (per_row or panel_width))
        if n_panels > 1:
            all_panels = sequence(lit(0), lit(n_panels - 1))
            shards = visiting(
                materialize(entries_df), all_panels, load / max(size.cells, 1)
            )
            return cls(signals, shards, _hashed_strips(signals, n_panels), n_panels)
        partitioner = Shards.by_range if in_order else Shards.by_hash
        shards = partitioner(
            entries_df, "row", TaskLimits.of(entries_df.sparkSession).tasks(load)
        )
        return cls(signals, shards, [signal.model for signal in signals])

    @classmethod
    def of_marked(cls, signals: Sequence[Signal], size: MatrixSize) -> Self:
        """Build tiles that pair each row only with the panels containing its marked candidates."""
        signals = materialize_models(signals)
        n_panels = count_panels([signal.model for signal in signals], size.cells)
        entries_df = union_entries(signals)
        if n_panels == 1:
            return cls.of(signals, size, per_row=1)
        marked_df = union_entries([signal for signal in signals if signal.marks])
        row_panels_df = marked_df.groupBy("row").agg(
            collect_set(hash_partition_column("feature", n_panels)).alias("panels")
        )
        shards = visiting(
            materialize(entries_df.join(hint_shuffle_join(row_panels_df), "row")),
            col("panels"),
        )
        return cls(signals, shards, _hashed_strips(signals, n_panels), n_panels)

    def map(
        self,
        selector: CandidateSelector,
        fields: dict[str, str],
        pruning: Callable | None = None,
    ) -> DataFrame:
        """Apply ``selector`` to every step of every tile and return a DataFrame with the given ``fields``."""
        specs = [signal.role for signal in self.signals]

        def process_tile(
            entries: pa.Table, model_blocks: Iterator[tuple[int, Block]]
        ) -> Iterator[list]:
            for step in Tile(
                entries, assemble_models(model_blocks, len(specs)), specs
            ).steps(pruning):
                yield from selector(step)

        return map_tiles(
            self.shards, list(enumerate(self.models)), process_tile, fields
        )


def count_panels(models: Sequence[Matrix | None], n_entries: int) -> int:
    """Return the number of panels needed for the materialized models.

    With many candidates and few rows, the candidates are split further to keep all cores busy.
    """
    models = [model for model in models if model]
    limits = TaskLimits.of(models[0].blocks.sparkSession)
    shapes = [model.shape for model in models]
    n_cols = max(shape.cols for shape in shapes)
    n_panels = limits.panels(
        sum(
            min(shape.rows * n_cols, SPARSE_CELL_COST * shape.cells) for shape in shapes
        )
    )
    return min(
        max(n_panels, limits.tasks(n_cols) if n_cols > n_entries else 1), max(n_cols, 1)
    )


def visiting(entries: DataFrame, panels: Column, load_per_entry: float = 1) -> Shards:
    """Replicate materialized entries to their row's ``panels`` and shard them into balanced, single-panel tiles."""
    spark = entries.sparkSession
    exploded_df = entries.withColumn("panel", explode(panels.cast("array<int>"))).drop(
        "panels"
    )
    panel_ids, n_entries = (
        column.to_numpy()
        for column in exploded_df.groupBy("panel").count().toArrow().columns
    )
    n_tasks = TaskLimits.of(spark).tasks(ceil(n_entries.sum() * load_per_entry))
    n_tiles = np.ceil(n_entries * (n_tasks / max(n_entries.sum(), 1))).astype(np.int32)
    tile_ranges = pa.table(
        {
            "panel": panel_ids,
            "n_tiles": n_tiles,
            "first": n_tiles.cumsum(dtype=np.int32) - n_tiles,
        }
    )
    joined_df = exploded_df.join(
        broadcast_if_small(spark.createDataFrame(tile_ranges), len(tile_ranges)),
        "panel",
    )
    tile = col("first") + hash_bucket("row", col("n_tiles"))
    return Shards(
        joined_df.select(*exploded_df.columns, tile.alias("tile")),
        max(int(n_tiles.sum()), 1),
        saved=True,
    )


def rank_candidates(
    signals: Sequence[Signal],
    ranking: Ranking,
    size: MatrixSize,
    pruning: type[DuplicateColumnPruning | NormPruning] | None = None,
) -> DataFrame:
    """Rank unmarked candidates across all panels and return ``(rule, row, col, *details, score, rank)``.

    ``size`` describes the signals' entries. Without a ``k``, the output partitions are ordered by row and rank.
    A ``pruning`` strategy skips scoring most of a panel without changing the result.
    """
    tiles = TiledSignals.of(
        signals,
        size,
        ranking.k and ranking.k * len(ranking.rules),
        in_order=ranking.k is None,
    )
    pruning = partial(pruning, k=ranking.k) if pruning and ranking.k else None
    rankings_df = tiles.map(ranking.best_of, ranking.fields, pruning)
    return rankings_df if tiles.n_panels == 1 else ranking.merge(rankings_df)


def score_unmarked(
    signals: Sequence[Signal], rule: ScoringRule, size: MatrixSize
) -> DataFrame:
    """Return ``(row, col, score)`` for every unmarked candidate with a score. The output is not sorted or shuffled."""

    def select_unmarked(step: TileStep) -> Iterator[list]:
        score = rule(step.scores())["score"]
        rows, cols = np.nonzero(~np.isnan(score) & ~step.marked)
        yield [step.row_ids[rows], step.col_ids[cols], score[rows, cols]]

    return TiledSignals.of(signals, size, per_row=None).map(
        select_unmarked, {**_CELL_FIELDS, "score": "double"}
    )


def score_marked(signals: Sequence[Signal], size: MatrixSize) -> DataFrame:
    """Return ``(row, col, *scores)`` for the marked candidates present in a model. Missing scores are filled with 0."""
    score_names = [name for signal in signals for name in signal.role.scores]

    def select_marked(step: TileStep) -> Iterator[list]:
        rows, cols = np.nonzero(step.marked)
        unique_cols, col_idx = np.unique(cols, return_inverse=True)
        values = (
            np.nan_to_num(score[rows, col_idx])
            for score in step.scores(unique_cols).values()
        )
        yield [step.row_ids[rows], step.col_ids[cols], *values]

    return TiledSignals.of_marked(signals, size).map(
        select_marked, {**_CELL_FIELDS, **dict.fromkeys(score_names, "double")}
    )


def explain_marked_scores(
    signals: Sequence[Signal], size: MatrixSize, k: int | None = None
) -> DataFrame:
    """Break each marked candidate's score into per-feature terms, as ``(row, col, score, feature, term, rank)``.

    The score comes from the first signal. If ``k`` is given, only the ``k`` largest terms are kept. Terms are selected
    within the model's blocks, and zero terms are dropped.
    """

    def select_terms(step: TileStep) -> Iterator[list]:
        product, (rows, cols) = step.products[0], np.nonzero(step.marked)
        entries = product.entries.between(step.start, step.start + len(step.row_ids))
        entry_counts = np.bincount(entries.rows, minlength=len(step.row_ids))
        pair_idx, entry_idx = expand_ranges(
            entry_counts.cumsum()[rows], entry_counts[rows]
        )
        terms = entries.weights[0, entry_idx] * product.model.at(
            entries.features[entry_idx], cols[pair_idx]
        )
        scores = np.bincount(pair_idx, terms)
        nonzero_idx = np.flatnonzero(terms)
        order, rank = top_k_sparse(pair_idx[nonzero_idx], terms[nonzero_idx], k)
        pair_idx, entry_idx, terms = (
            arr[nonzero_idx[order]] for arr in (pair_idx, entry_idx, terms)
        )
        yield [
            step.row_ids[rows[pair_idx]],
            step.col_ids[cols[pair_idx]],
            scores[pair_idx],
            entries.features[entry_idx],
            terms,
            rank,
        ]

    fields = {
        **_CELL_FIELDS,
        "score": "double",
        "feature": "bigint",
        "term": "double",
        "rank": "int",
    }
    return TiledSignals.of_marked(signals, size).map(select_terms, fields)


def _hashed_strips(signals: Sequence[Signal], n_panels: int) -> list[DataFrame | None]:
    return [
        s.model
        and s.model.strips(
            lambda block: hash_partition(block.col_ids, n_panels)[block.cols]
        )
        for s in signals
    ]
