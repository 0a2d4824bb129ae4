"""Exact top-k ranking with upper-bound pruning, so each row is scored against only a few panels.

Candidates are sorted by descending weight and partitioned into *bands* of one or more panels. Each row of the primary
model is split in two: its largest cells form its *head*, and the remaining cells are reduced to one upper bound per
band (``ceilings``). The other models get the same per-band bounds. Heads and bounds together grow only with the
catalogue size, not with its square.

A planning pass sums the heads of a row's features, which gives a lower and an upper score bound for each head
candidate. The k-th largest lower bound is the row's pruning *threshold*. The per-band bounds cover everything else.
The row is then scored only against panels where a score that is not yet exact could reach the threshold. Pruning
does not rely on a global candidate list, so rows from different markets or tastes each select their own few panels.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr

from screenpick.matrix.blocks import Block, Matrix, lookup_positions
from screenpick.matrix.routing import Shards
from screenpick.matrix.scoring import (
    Ranking,
    TiledSignals,
    count_panels,
    rank_candidates,
    visiting,
)
from screenpick.matrix.signals import (
    Signal,
    union_entries,
    map_tiles,
    materialize_models,
)
from screenpick.matrix.tile import (
    SPARSE_CELL_COST,
    TileEntries,
    SignalSpec,
    Scores,
    Tile,
    assemble_models,
    is_marked,
    top_k_sparse,
    tie_margin,
)
from screenpick.matrix.tiling import TaskLimits, MatrixSize
from screenpick.operators.joins import hint_shuffle_join
from screenpick.session import run_concurrently
from screenpick.sources.scratch import materialize, materialize_with_metrics

# Weights are bucketed on a log scale with this many levels per doubling. Weights in one level are treated as equal.
_LEVELS_PER_DOUBLING = 32

# A band holds one panel, or this fraction of all preceding bands, so the band count grows logarithmically.
_BAND_GROWTH = 0.1

# Relative floating-point tolerance, needed because bounds and scores are summed in different orders.
_NOISE = 1e-12


@dataclass(frozen=True)
class PanelIndex:
    """Pruning index for a set of models. It is independent of the scored rows, so it can be reused across batches.

    ``ceilings`` and ``strips`` are keyed by the model's signal index, and ``band_of`` maps each panel to its band.
    """

    heads: Matrix
    ceilings: dict[int, Matrix]
    strips: dict[int, DataFrame]
    band_of: np.ndarray

    @classmethod
    def of(cls, models: Sequence[Matrix | None], k: int) -> Self:
        """Index materialized models for top-``k`` queries. Queries with a larger k stay exact but scan more panels."""
        spark = models[0].blocks.sparkSession
        limits = TaskLimits.of(spark)
        panel_models, band_of = _place(
            {i: model for i, model in enumerate(models) if model}, limits
        )
        n_head = max(limits.head_cells, k)
        n_bands = int(band_of[-1]) + 1
        summaries = [
            panel_models[0].map_blocks(
                partial(_build_head_block, n_head, band_of),
                MatrixSize.dense(panel_models[0].shape.rows, n_head),
            )
        ]
        summaries += [
            model.map_blocks(
                partial(_build_upper_bound_block, 0 if i else n_head, band_of),
                MatrixSize.dense(model.shape.rows, n_bands),
            )
            for i, model in panel_models.items()
        ]
        heads, *upper_bounds = run_concurrently(
            spark, *(summary.materialized for summary in summaries)
        )
        strips = {
            i: model.strips(lambda block: block.values[1])
            for i, model in panel_models.items()
        }
        return cls(
            heads, dict(zip(panel_models, upper_bounds, strict=True)), strips, band_of
        )

    def save(self, folder: str) -> None:
        """Write the index to a new folder. Scoring with a loaded index never unpacks the primary model."""
        spark = self.heads.blocks.sparkSession
        layout_df = spark.createDataFrame(
            pa.table({"signals": [list(self.strips)], "band_of": [self.band_of]})
        )
        run_concurrently(
            spark,
            partial(layout_df.write.parquet, f"{folder}/layout"),
            partial(self.heads.save, f"{folder}/heads"),
            *(
                partial(upper_bounds.save, f"{folder}/ceilings-{i}")
                for i, upper_bounds in self.ceilings.items()
            ),
            *(
                partial(strips_df.write.parquet, f"{folder}/strips-{i}")
                for i, strips_df in self.strips.items()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        signal_indices, band_of = spark.read.parquet(f"{folder}/layout").first()
        upper_bounds = {
            i: Matrix.load(spark, f"{folder}/ceilings-{i}") for i in signal_indices
        }
        strips = {i: spark.read.parquet(f"{folder}/strips-{i}") for i in signal_indices}
        return cls(
            Matrix.load(spark, f"{folder}/heads"),
            upper_bounds,
            strips,
            np.array(band_of),
        )


def top_candidates(
    signals: Sequence[Signal],
    ranking: Ranking,
    size: MatrixSize,
    quality: float = 1.0,
    index: PanelIndex | None = None,
) -> DataFrame:
    """Return the same result as ``rank_candidates`` without scoring every candidate.

    The first signal is the primary one and must have only positive weights and cells. The others have few cells per
    candidate. Each rule must be monotonic in the primary score, and must not decrease as scores rise above their
    signals' floors.

    A ``quality`` below 1 scales down the primary score's bounds. Fewer panels are scanned, a score may omit terms
    outside the heads, and the score at each rank is at least that fraction of the best possible.

    Pass an ``index`` built from the same models, in the same positions, to avoid rebuilding it.
    """
    signals = materialize_models(signals)
    full_models = [signal.model for signal in signals]
    if ranking.k is None or (
        quality == 1 and count_panels(full_models, size.cells) == 1
    ):
        return rank_candidates(signals, ranking, size)

    spark = signals[0].entries.sparkSession
    (entries_df, n_entries), index = run_concurrently(
        spark,
        lambda: materialize_with_metrics(union_entries(signals), "count(*)"),
        lambda: index or PanelIndex.of(full_models, ranking.k),
    )
    floors = {i: signal.floor for i, signal in enumerate(signals) if signal.model}
    summaries = index.heads, *(index.ceilings[i] for i in floors)
    heads, *upper_bounds = run_concurrently(
        spark, *(summary.filled_cells for summary in summaries)
    )
    models = [
        *enumerate([heads, *full_models[1:]]),
        *zip(floors, upper_bounds, strict=True),
    ]

    specs = [
        signals[0].role._replace(form="sparse"),
        *(signal.role for signal in signals[1:]),
    ]
    planner = _PanelPlanner(specs, floors, ranking, index.band_of, quality)
    shards = Shards.by_hash(
        entries_df, "row", TaskLimits.of(spark).tasks(n_entries), saved=True
    )
    plan_df = map_tiles(
        shards, models, planner.plan, {**ranking.fields, "panel": "int"}
    )
    plan_df, n_scans = materialize_with_metrics(plan_df, "count_if(panel >= 0)")
    resolved_df = plan_df.where("panel < 0").drop("panel")
    if not n_scans:
        return resolved_df

    row_panels_df = (
        plan_df.where("panel >= 0")
        .groupBy("row")
        .agg(collect_list("panel").alias("panels"))
    )
    shards = visiting(
        materialize(entries_df.join(hint_shuffle_join(row_panels_df), "row")),
        col("panels"),
    )
    strips = [model and index.strips[i] for i, model in enumerate(full_models)]
    return ranking.merge(
        resolved_df.union(
            TiledSignals(signals, shards, strips).map(ranking.best_of, ranking.fields)
        )
    )


def _place(
    models: dict[int, Matrix], limits: TaskLimits
) -> tuple[dict[int, Matrix], np.ndarray]:
    """Return the models with each column's panel and weight added to its cell values, and the panel-to-band mapping."""
    column_stats = (
        model.column_figures().selectExpr("col", "0D" if i else "total", "n_cells")
        for i, model in models.items()
    )
    n_features = sum(model.shape.rows for model in models.values())
    columns = reduce(DataFrame.union, column_stats).groupBy("col")
    level = expr(f"floor({_LEVELS_PER_DOUBLING} * log2(1 + sum(total))) AS level")
    cost = expr(f"least({n_features}, {SPARSE_CELL_COST} * sum(n_cells)) AS cost")
    columns, n_columns = materialize_with_metrics(
        columns.agg(F.sum("total").alias("weight"), level, cost), "count(*)"
    )

    min_levels, band_costs = [0], [0]
    for level, cost in sorted(
        columns.groupBy("level").sum("cost").collect(), reverse=True
    ):
        if band_costs[-1] and band_costs[-1] + cost > max(
            limits.panel_cells, sum(band_costs) * _BAND_GROWTH
        ):
            min_levels.append(0)
            band_costs.append(0)
        min_levels[-1], band_costs[-1] = level, band_costs[-1] + cost
    panel_counts = [max(ceil(cost / limits.panel_cells), 1) for cost in band_costs]
    cases = (
        f"WHEN level >= {level} THEN {sum(panel_counts[:band])} + pmod(xxhash64(col), {panel_counts[band]})"
        for band, level in enumerate(min_levels)
    )
    assignments_df = columns.selectExpr(
        "col", f"CASE {' '.join(cases)} END AS panel", "weight"
    )
    panel_models = {
        i: model.with_column_values(assignments_df, n_columns)
        for i, model in models.items()
    }
    return panel_models, np.repeat(np.arange(len(panel_counts)), panel_counts)


def _split(
    n_head: int, band_of: np.ndarray, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a block with assigned panels into head and tail cells.

    Return the head cell indices, each cell's band, and the tail's largest positive and negative magnitudes per row
    and band.
    """
    value, panel, weight = block.values
    band = band_of[panel.astype(np.int64)]
    order = np.argsort(block.rows, kind="stable")
    head_idx = np.empty(0, np.int64)
    if n_head:
        head_idx = order[
            top_k_sparse(
                block.rows[order], value[order], n_head, tiebreak=weight[order]
            )[0]
        ]
    tail = value.copy()
    tail_bounds = np.zeros((2, len(block.row_ids), band_of[-1] + 1))
    tail[head_idx] = 0
    for bound, signed_values in zip(tail_bounds, (tail, -tail), strict=True):
        np.maximum.at(bound.ravel(), block.rows * bound.shape[1] + band, signed_values)
    return head_idx, band, tail_bounds


def _build_head_block(n_head: int, band_of: np.ndarray, block: Block) -> Block:
    """Build a block of head cells, each with its value, its panel and the tail bound that it replaces."""
    head_idx, band, tail_bounds = _split(n_head, band_of, block)
    return Block.of(
        *block.cells(head_idx)[:4], tail_bounds[0, block.rows[head_idx], band[head_idx]]
    )


def _build_upper_bound_block(n_head: int, band_of: np.ndarray, block: Block) -> Block:
    tail_bounds = _split(n_head, band_of, block)[2]
    rows, bands = np.nonzero(tail_bounds.any(axis=0))
    return Block(
        block.row_ids,
        rows,
        np.arange(tail_bounds.shape[2]),
        bands,
        tail_bounds[:, rows, bands],
    )


class _UpperBounds:
    """Task-local upper bounds for one model.

    Summing per-feature bounds overestimates, since no movie has every genre at full weight. When ``full_model`` is
    available, its largest column norm gives a second bound by the Cauchy-Schwarz inequality. The norm is computed
    after dividing each cell by its feature's largest bound.
    """

    def __init__(self, block: Block, n_bands: int, full_model: Block | None):
        self.feature_ids = block.row_ids
        self.reaches = np.zeros((2, len(block.row_ids) + 1, n_bands))
        # A row that spans several blocks has a bound from each, so take the maximum.
        for bound, values in zip(self.reaches, block.values, strict=False):
            np.maximum.at(
                bound.ravel(), block.rows * n_bands + block.col_ids[block.cols], values
            )
        self.highest = self.reaches.max(axis=2)
        self.longest = None
        if full_model is not None:
            features, _, values = full_model.cells(
                nonzero_idx := np.flatnonzero(full_model.values[0])
            )
            normalized = values / self.highest[self._places(features, values)]
            self.longest = np.sqrt(
                np.bincount(full_model.cols[nonzero_idx], normalized**2).max(initial=0)
            )

    def bounds(self, entries: TileEntries, n_rows: int) -> np.ndarray:
        """Return the maximum contribution of non-head cells by weight, row and band. Rows without entries get NaN."""
        bounds = np.full((len(entries.weights), n_rows, self.reaches.shape[2]), np.nan)
        rows, starts = np.unique(entries.rows, return_index=True)
        bound_idx = self._places(entries.features, entries.weights)
        bounds[:, rows] = np.add.reduceat(
            self.reaches[bound_idx] * np.abs(entries.weights)[:, :, None],
            starts,
            axis=1,
        )
        if self.longest is not None:
            row_norms = np.sqrt(
                np.add.reduceat(
                    (self.highest[bound_idx] * entries.weights) ** 2, starts, axis=1
                )
            )
            bounds[:, rows] = np.minimum(
                bounds[:, rows], self.longest * row_norms[:, :, None]
            )
        return bounds

    def _places(
        self, features: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (values < 0).astype(int), lookup_positions(self.feature_ids, features)


class _HeadEstimates(NamedTuple):
    """Score bounds for a batch of rows, derived from the head cells.

    ``cells`` holds the unmarked head candidates and ``panels`` their panels. Their primary scores lie between
    ``lowest`` and ``highest``, and ``others`` holds their exact scores from the other signals. ``beyond`` is the upper
    bound for all other candidates, by row and band.
    """

    cells: Block
    panels: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    others: Scores
    beyond: Scores


@dataclass(frozen=True)
class _PanelPlanner:
    """Planning pass that yields the already resolved ranking entries (with panel -1) and the panels left to scan."""

    roles: Sequence[SignalSpec]
    floors: dict[int, float]
    ranking: Ranking
    band_of: np.ndarray
    quality: float

    def plan(
        self, entries: pa.Table, model_blocks: Iterator[tuple[int, Block]]
    ) -> Iterator[list]:
        n_signals = len(self.roles)
        n_bands = self.band_of[-1] + 1
        models = assemble_models(model_blocks, n_signals + len(self.floors))
        tile = Tile(entries, models[:n_signals], self.roles)
        upper_bounds = {
            i: _UpperBounds(block, n_bands, models[i] if i else None)
            for i, block in zip(self.floors, models[n_signals:], strict=True)
        }
        primary = tile.products[0]
        for start, stop in primary.model.steps(primary.entries, len(tile.row_ids)):
            yield from self._decide(self._outlook(tile, upper_bounds, start, stop))

    def _outlook(
        self, tile: Tile, upper_bounds: dict[int, _UpperBounds], start: int, stop: int
    ) -> _HeadEstimates:
        entries = {
            i: tile.products[i].entries.between(start, stop) for i in upper_bounds
        }
        tail_bounds = {
            i: upper_bounds[i].bounds(entries[i], stop - start) for i in upper_bounds
        }

        heads = tile.products[0].model
        n_cols = max(len(tile.col_ids), 1)
        entry_idx, cell_idx = heads.terms(entries[0])
        value, panel, cell_bound = (
            heads.values[:, cell_idx] if len(cell_idx) else np.empty((3, 0))
        )
        pair_keys, pair_idx = np.unique(
            entries[0].rows[entry_idx] * n_cols + heads.cols[cell_idx],
            return_inverse=True,
        )
        head_scores, replaced_bounds = (
            np.bincount(pair_idx, entries[0].weights[0, entry_idx] * arr)
            for arr in (value, cell_bound)
        )
        panels = np.empty(len(pair_keys), np.int64)
        panels[pair_idx] = panel

        cells = Block(
            tile.row_ids[start:stop],
            pair_keys // n_cols,
            tile.col_ids,
            pair_keys % n_cols,
            np.empty((0, 0)),
        )
        is_unmarked = ~is_marked(cells, tile.marks.between(start, stop))
        rows, cols, panels, head_scores, replaced_bounds = (
            arr[is_unmarked]
            for arr in (cells.rows, cells.cols, panels, head_scores, replaced_bounds)
        )
        max_scores = np.maximum(
            head_scores,
            self.quality
            * (
                head_scores
                + tail_bounds[0][0, rows, self.band_of[panels]]
                - replaced_bounds
            ),
        )

        unique_cols, col_idx = np.unique(cols, return_inverse=True)
        other_scores = {
            name: np.broadcast_to(score, (stop - start, len(unique_cols)))[
                rows, col_idx
            ]
            for product in list(tile.products.values())[1:]
            for name, score in product.scores(start, stop, unique_cols).items()
        }
        tail_bounds[0] *= self.quality
        band_bounds = {
            name: np.maximum(bound, self.floors[i])
            for i, bounds in tail_bounds.items()
            for name, bound in zip(self.roles[i].scores, bounds, strict=True)
        }
        for product in tile.products.values():
            if product.role.form == "constant":
                band_bounds |= product.scores(start, stop, None)
        return _HeadEstimates(
            cells._replace(rows=rows, cols=cols),
            panels,
            head_scores,
            max_scores,
            other_scores,
            band_bounds,
        )

    def _decide(self, estimates: _HeadEstimates) -> Iterator[list]:
        ranking, (primary_name,), (row_ids, rows, col_ids, cols, _) = (
            self.ranking,
            self.roles[0].scores,
            estimates.cells,
        )
        needs_scan = np.zeros((len(row_ids), len(self.band_of)), bool)
        rule_results = []
        for rule in ranking.rules:
            result, result_at_max = (
                rule({primary_name: bound, **estimates.others})
                for bound in (estimates.lowest, estimates.highest)
            )
            lower = np.fmin(result["score"], result_at_max["score"])
            upper = np.fmax(result["score"], result_at_max["score"])
            top_idx, rank = top_k_sparse(rows, np.fmax(lower, -np.inf), ranking.k)
            threshold = np.full(len(row_ids), -np.inf)
            kth_idx = top_idx[rank == ranking.k]
            threshold[rows[kth_idx]] = np.fmax(
                lower[kth_idx]
                - np.abs(lower[kth_idx]) * _NOISE
                - tie_margin(ranking.decimals),
                -np.inf,
            )

            may_qualify = upper >= threshold[rows]
            is_uncertain = may_qualify & (estimates.highest > estimates.lowest)
            needs_scan[rows[is_uncertain], estimates.panels[is_uncertain]] = True
            needs_scan |= (rule(estimates.beyond)["score"] >= threshold[:, None])[
                :, self.band_of
            ]
            rule_results.append((result, may_qualify))

        for rule_idx, (result, may_qualify) in enumerate(rule_results):
            resolved_idx = np.flatnonzero(
                may_qualify & ~needs_scan[rows, estimates.panels]
            )
            tiebreak = (
                result[ranking.tiebreak][resolved_idx] if ranking.tiebreak else None
            )
            order, rank = top_k_sparse(
                rows[resolved_idx],
                result["score"][resolved_idx],
                ranking.k,
                ranking.decimals,
                tiebreak,
            )
            resolved_idx, n = resolved_idx[order], len(order)
            values = (result[name][resolved_idx] for name in ranking.values)
            yield [
                np.full(n, rule_idx),
                row_ids[rows[resolved_idx]],
                col_ids[cols[resolved_idx]],
                *values,
                rank,
                np.full(n, -1),
            ]
        scan_rows, panels = np.nonzero(needs_scan)
        zeros = np.zeros_like(panels)
        yield [
            zeros,
            row_ids[scan_rows],
            zeros,
            *[zeros * 1.0] * len(ranking.values),
            zeros,
            panels,
        ]
