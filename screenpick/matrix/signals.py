"""The operands of the scoring matrix product (entries and models), and their distribution to tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from screenpick.matrix.blocks import ALL_COLUMNS, Block, Matrix, group_indices_by_key
from screenpick.matrix.routing import RoutedSide, Shards, map_key_groups, map_shards
from screenpick.matrix.tile import SignalSpec

# Function applied to a tile's entries and its (model index, block) pairs. It yields lists of columns.
TileFunction = Callable[[pa.Table, Iterator[tuple[int, Block]]], Iterator[list]]

_ARROW_TYPES = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}
_ROWS_PER_BATCH = 50_000


@dataclass(frozen=True)
class Signal:
    """One scoring input: weighted features per row, and an optional model.

    ``entries`` has a row id, a feature id and any number of weight columns, in that order, and is unique on
    row and feature. ``model`` is a feature-by-candidate matrix. Each weight column produces a score of the
    same name: the sum of weight times model value over the row's features. Rows without entries and
    candidates missing from the model have no score.

    If ``marks`` is set, the features are themselves candidates, such as the movies a user has seen. A signal
    with neither model nor marks has one entry per row, whose weights are used as the scores for every candidate.
    ``floor`` is the minimum value for upper bounds, and must count at least as much as a missing score.
    """

    entries: DataFrame
    model: Matrix | None = None
    marks: bool = False
    floor: float = 0.0

    @property
    def role(self) -> SignalSpec:
        score_names = self.entries.columns[2:] if self.model or not self.marks else []
        return SignalSpec(
            score_names, self.marks, "product" if self.model else "constant"
        )


def materialize_models(signals: Sequence[Signal]) -> list[Signal]:
    return [
        replace(signal, model=signal.model and signal.model.materialized())
        for signal in signals
    ]


def union_entries(signals: Sequence[Signal]) -> DataFrame:
    """Union all signals' entries as ``(signal, row, feature, *weights)``, where ``signal`` is the signal's index."""

    def normalize_schema(signal_idx: int, signal: Signal) -> DataFrame:
        row_col, feature_col = signal.entries.columns[:2]
        id_exprs = (
            f"{signal_idx} AS signal",
            f"bigint({row_col}) AS row",
            f"bigint({feature_col}) AS feature",
        )
        return signal.entries.selectExpr(
            *id_exprs, *(f"double({name}) AS {name}" for name in signal.role.scores)
        )

    dfs = (
        normalize_schema(signal_idx, signal)
        for signal_idx, signal in enumerate(signals)
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def map_tiles(
    shards: Shards,
    models: Sequence[tuple[int, Matrix | DataFrame | None]],
    func: TileFunction,
    fields: dict[str, str],
) -> DataFrame:
    """Apply ``func`` to each tile of entries and return a DataFrame with the given ``fields``.

    Each model is paired with the index of the signal whose features select its rows. A materialized matrix is
    broadcast if it is small. Otherwise a tile receives only the model rows for its own features and, for a DataFrame
    of strips, only those in its ``panel``.
    """
    broadcasts, strip_dfs = {}, []
    for model_idx, (signal_idx, model) in enumerate(models):
        if isinstance(model, Matrix) and model.broadcast:
            broadcasts[model_idx] = model.broadcast
        elif model is not None:
            model_df = model.strips() if isinstance(model, Matrix) else model
            strip_dfs.append(
                model_df.withColumns(
                    {"model": lit(model_idx), "signal": lit(signal_idx)}
                )
            )
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}
    )

    def process_shard(
        entries: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        broadcast_blocks = (
            (model_idx, Block.join(blocks.value))
            for model_idx, blocks in broadcasts.items()
        )
        model_batches = (
            (i, batch.take(indices))
            for batch in batches
            for i, indices in group_indices_by_key(batch["model"].to_numpy())
        )
        routed_blocks = (
            (model_idx, Block.from_strips(batch)) for model_idx, batch in model_batches
        )
        return _to_record_batches(
            func(entries, chain(broadcast_blocks, routed_blocks)), arrow_schema
        )

    ddl_schema = ", ".join(f"{name} {dtype}" for name, dtype in fields.items())
    if not strip_dfs:
        return map_key_groups(shards, "row", process_shard, ddl_schema)
    feature_col = explode(array("feature", lit(ALL_COLUMNS))).alias("feature")
    routing_cols = [
        "tile",
        "signal",
        feature_col,
        *(["panel"] if "panel" in shards.rows.columns else []),
    ]
    side = RoutedSide(
        reduce(DataFrame.union, strip_dfs),
        lambda entries_df: entries_df.select(routing_cols),
    )
    return map_shards(shards, process_shard, ddl_schema, side)


def _to_record_batches(
    chunks: Iterator[list], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Buffer small column chunks into larger record batches, converting NaN to null."""
    buffer, n_rows = [], 0
    for chunk in chain(chunks, [None]):
        if chunk is not None:
            buffer.append(chunk)
            n_rows += len(chunk[0])
        if n_rows >= (1 if chunk is None else _ROWS_PER_BATCH):
            columns = (
                pa.array(np.concatenate(arrays), from_pandas=True)
                for arrays in zip(*buffer, strict=True)
            )
            yield pa.record_batch(list(columns), schema=schema)
            buffer, n_rows = [], 0
