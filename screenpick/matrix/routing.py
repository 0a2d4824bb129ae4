"""Supply each shard of a large table with the rows it needs from a side table.

A side table that is small in bytes is broadcast. A larger one is *routed*: the shards list their keys, and a join
sends each row only to the shards that requested it, where it is streamed in batches.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode, expr, spark_partition_id

from screenpick.functions.numbers import hash_bucket
from screenpick.matrix.tiling import TaskLimits, rebatch_on_key_boundaries
from screenpick.operators.joins import is_broadcastable, prepare_skew_join_lookup
from screenpick.sources.scratch import materialize

# Part file numbers have five digits, so only this many sort correctly by name. Above this limit, tiles share tasks.
_MAX_TASKS = 100_000

# Function applied to one tile's rows and its side table batches.
ShardFunction = Callable[[pa.Table, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class Shards(NamedTuple):
    """A DataFrame of ``rows`` sharded by a ``tile`` column with values below ``count``.

    ``in_place`` means each tile is already a partition. ``saved`` means the rows are cheap to re-read and get the
    same tile assignment on every read.
    """

    rows: DataFrame
    count: int
    in_place: bool = False
    saved: bool = False

    @classmethod
    def by_hash(
        cls, rows: DataFrame, key: str, count: int, saved: bool = False
    ) -> Self:
        return cls(rows.withColumn("tile", hash_bucket(key, count)), count, saved=saved)

    @classmethod
    def by_range(cls, rows: DataFrame, key: str, count: int) -> Self:
        """Range-partition the rows, so tiles and their output partitions are in ascending key order."""
        partitioned_df = rows.repartitionByRange(count, key).withColumn(
            "tile", spark_partition_id()
        )
        return cls(partitioned_df, count, in_place=count <= _MAX_TASKS)


class RoutedSide(NamedTuple):
    """A side table, and a function that maps the shards' rows to ``tile`` and the join keys that tile needs."""

    rows: DataFrame
    needs: Callable[[DataFrame], DataFrame]


def map_shards_with_side(
    shards: Shards, side: RoutedSide, n_side_rows: int, func: ShardFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to each tile and at least the side rows it needs, broadcasting the side table if it is small."""
    if not is_broadcastable(side.rows, n_side_rows):
        return map_shards(shards, func, schema, side)
    side_broadcast = side.rows.sparkSession.sparkContext.broadcast(side.rows.toArrow())
    return map_shards(
        shards,
        lambda tile_rows, _: func(tile_rows, side_broadcast.value.to_batches()),
        schema,
    )


def map_shards(
    shards: Shards, func: ShardFunction, schema: str, side: RoutedSide | None = None
) -> DataFrame:
    """Apply ``func`` to each tile and the side rows routed to it. A task holds one tile in memory at a time."""
    df = shards.rows if shards.saved or side is None else materialize(shards.rows)
    tagged_df = df.withColumn("turn", expr("2L * tile"))
    if side is not None:
        routed_df = route(side.rows, side.needs(df), shards.count).withColumn(
            "turn", expr("2L * tile + 1")
        )
        tagged_df = tagged_df.unionByName(routed_df, allowMissingColumns=True)
    if side is not None or not shards.in_place:
        tagged_df = _repartition_by_tile(tagged_df, shards.count).sortWithinPartitions(
            "turn"
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in groupby(
            _split_batches_by_turn(batches), lambda batch: batch["tile"][0].as_py()
        ):
            groups = (
                group
                for _, group in groupby(
                    tile_batches, lambda batch: batch["turn"][0].as_py()
                )
            )
            tile_rows = pa.Table.from_batches(next(groups))
            yield from func(tile_rows, next(groups, ()))

    return tagged_df.mapInArrow(process_partition, schema)


def map_key_groups(
    shards: Shards, key: str, func: ShardFunction, schema: str
) -> DataFrame:
    """Apply ``func`` to batches of complete key groups, without a side table.

    ``func`` must process each key independently. A task holds only one batch in memory at a time.
    """
    df = (
        shards.rows
        if shards.in_place
        else _repartition_by_tile(shards.rows, shards.count)
    )
    batch_size = TaskLimits.of(df.sparkSession).run_rows

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_on_key_boundaries(batches, [key], batch_size):
            yield from func(pa.Table.from_batches([batch]), ())

    return df.sortWithinPartitions(key).mapInArrow(process_partition, schema)


def route(side: DataFrame, needs: DataFrame, n_tiles: int) -> DataFrame:
    """Replicate each side row once for every ``tile`` that needs its join key.

    Each key's tiles are salted by ``lane``, so a hot key that every tile needs is spread across many tasks. When
    ``needs`` is small, unmatched side rows are never shuffled.
    """
    join_keys = [name for name in needs.columns if name != "tile"]
    fan_out = TaskLimits.of(side.sparkSession).fan_out
    salted_groups = needs.distinct().groupBy(
        *join_keys, expr(f"tile div {fan_out} AS lane")
    )
    matched_df = side.join(
        prepare_skew_join_lookup(
            salted_groups.agg(collect_list("tile").alias("tiles"))
        ),
        join_keys,
    )
    if n_tiles > fan_out:
        matched_df = matched_df.repartition(
            min(ceil(n_tiles / 2), _MAX_TASKS), *join_keys, "lane"
        )
    return matched_df.select(*side.columns, explode("tiles").alias("tile"))


def _repartition_by_tile(rows: DataFrame, n_tiles: int) -> DataFrame:
    n_tasks = min(n_tiles, _MAX_TASKS)
    return rows.repartitionById(n_tasks, expr(f"int({n_tasks}L * tile div {n_tiles})"))


def _split_batches_by_turn(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(np.diff(batch["turn"].to_numpy(), prepend=-1)).tolist()
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
