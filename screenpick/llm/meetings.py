"""Assign documents to *tiles* of bounded size, so they can be compared without materializing pairs as rows.

A *comparison group* (the ``meeting`` column) is a set of documents to compare, either left side against right side
or all pairs. Small groups share a tile. A large group is split into blocks, and each pair of blocks is a tile.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from screenpick.llm.words import byte_lengths
from screenpick.matrix.tiling import TaskLimits
from screenpick.operators.joins import broadcast_if_small, prepare_skew_join_lookup
from screenpick.sources.scratch import materialize_with_metrics

# A group that fills at least this fraction of a block gets dedicated blocks.
DEDICATED_BLOCK_THRESHOLD = 1 / 8

# Processing a block costs about as much as processing this many ordinary rows.
_ROWS_PER_BLOCK = 20_000


@dataclass(frozen=True)
class BlockLimits:
    """Target block size in documents or bytes, whichever limit is reached first. Does not affect results."""

    n_docs: int = 256
    n_bytes: int = 2**22

    def loads(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of a block that each text occupies."""
        return np.maximum(byte_lengths(texts) / self.n_bytes, 1 / self.n_docs).clip(
            max=1
        )


class TileAssignments(NamedTuple):
    """Materialized ``(tile, doc_id, ...)`` rows, their count, and the number of tasks to process them with."""

    rows: DataFrame
    n_rows: int
    n_tasks: int

    def with_texts(self, texts: DataFrame) -> DataFrame:
        """Join the assignments to their ``text``, broadcasting them when small to avoid shuffling unrelated texts."""
        return texts.join(broadcast_if_small(self.rows, self.n_rows), "doc_id")

    def in_tiles(
        self, df: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``compare`` to each tile, deduplicated and sorted by id. A group's tiles go to tasks round-robin."""

        def deduplicate_and_compare(tile: pa.Table) -> pa.Table:
            return compare(
                tile.take(np.unique(tile["doc_id"].to_numpy(), return_index=True)[1])
            )

        with_tasks = df.withColumn("task", expr(f"int(pmod(tile, {self.n_tasks}))"))
        return (
            with_tasks.repartitionById(self.n_tasks, "task")
            .groupBy("task", "tile")
            .applyInArrow(deduplicate_and_compare, schema)
        )


def assign_tiles(members: DataFrame) -> TileAssignments:
    """Assign each ``(meeting, side, doc_id, load)`` row to its tiles, preserving any other columns.

    Within a group, either side -1 is compared with side 1, or every member has side 0 and all pairs are compared.
    """
    members, total_load = materialize_with_metrics(members, "coalesce(sum(load), 1)")
    block_counts = {
        name: expr(
            f"greatest(ceil(round(sum(if({side_filter}, load, 0)), 3)), bigint(any({side_filter})))"
        ).alias(name)
        for name, side_filter in (("n_left", "side <= 0"), ("n_right", "side >= 0"))
    }
    group_sizes = members.groupBy("meeting").agg(
        F.sum("load").alias("load"), *block_counts.values()
    )
    large_groups = prepare_skew_join_lookup(
        group_sizes.where(col("load") >= DEDICATED_BLOCK_THRESHOLD).drop("load"),
        ceil(total_load / DEDICATED_BLOCK_THRESHOLD),
    )
    block_pairs = (
        members.join(large_groups, "meeting", "left")
        .where("coalesce(n_left * n_right, 1) > 0")
        .withColumn(
            "own",
            expr("pmod(xxhash64(doc_id, meeting), if(side < 0, n_left, n_right))"),
        )
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, coalesce(if(side < 0, n_right, n_left), 1) - 1))"
            ),
        )
        # Skip diagonal tiles in all-pairs groups: a block's internal pairs are covered by its other tiles.
        .where("coalesce(side != 0 OR own != other OR n_left = 1, true)")
    )
    tile_offset = "if(side < 0 OR side = 0 AND own < other, own * n_right + other, other * n_right + own)"
    tile = expr(
        f"coalesce(shiftright(xxhash64(meeting), 2) + {tile_offset}, pmod(xxhash64(meeting), {ceil(total_load)}))"
    )
    output_columns = [name for name in members.columns if name != "meeting"]
    assignments, n_rows, assigned_load = materialize_with_metrics(
        block_pairs.select(tile.alias("tile"), *output_columns),
        "count(*)",
        "coalesce(sum(load), 0)",
    )
    return TileAssignments(
        assignments.drop("load"),
        n_rows,
        TaskLimits.of(members.sparkSession).tasks(
            ceil(assigned_load * _ROWS_PER_BLOCK)
        ),
    )


def assign_tiles_with_anchors(members: DataFrame) -> TileAssignments:
    """Assign ``(doc_id, load, host)`` rows to tiles, replicating the anchor document ``host`` into each one."""
    members = members.withColumnRenamed("host", "meeting").withColumn("side", lit(1))
    anchors = members.selectExpr(
        "meeting", "meeting AS doc_id", "-1 AS side", "0D AS load"
    ).distinct()
    return assign_tiles(members.unionByName(anchors, allowMissingColumns=True))
