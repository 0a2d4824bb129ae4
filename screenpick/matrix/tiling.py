"""Task sizing and tile partitioning for distributed matrix operations."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, fields
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import explode, lit, sequence

# Spark allows 2**24 shuffle partitions. Above this cap, each task processes several tiles sequentially.
_MAX_PARTITIONS = 2**20


@dataclass(frozen=True)
class TaskLimits:
    """Task sizes, each settable as ``spark.screenpick.<name>``. No exact result depends on them."""

    cores: int
    # Maximum input or output rows per task, and the minimum that justifies a separate task.
    task_rows: int = 2_000_000
    min_task_rows: int = 10_000
    # Maximum bytes of text that one task sorts into a stored table.
    task_bytes: int = 2**27
    # Rows per Python batch, when a task's input can be split.
    run_rows: int = 200_000
    # Maximum model cells that a scoring task holds as dense doubles.
    panel_cells: int = 8_000_000
    # Cells per stored matrix block, and partial blocks summed per task.
    block_cells: int = 1_000_000
    fan_in: int = 16
    # Number of tiles to which one task replicates a routed row.
    fan_out: int = 64
    # Groups larger than this are split across tasks before pair generation.
    group_slice: int = 2_048
    # Maximum size of a single broadcast.
    broadcast_bytes: int = 2**25
    # Number of largest cells per model row used to select the initial top-k candidates.
    head_cells: int = 64
    # Rows per bucket of a stored table, and lines per ranked score file.
    bucket_rows: int = 8_000_000
    file_lines: int = 500_000

    @classmethod
    def of(cls, spark: SparkSession) -> Self:
        settings = {
            field.name: spark.conf.get(f"spark.screenpick.{field.name}", None)
            for field in fields(cls)
        }
        overrides = {name: int(value) for name, value in settings.items() if value}
        return cls(**{"cores": spark.sparkContext.defaultParallelism, **overrides})

    def tasks(self, n_rows: int, rows_per_task: int | None = None) -> int:
        """Return a task count that respects the row limit, rounded up to a multiple of ``cores`` given enough rows."""
        min_tasks = max(ceil(n_rows / (rows_per_task or self.task_rows)), 1)
        return max(
            min_tasks,
            min(
                ceil(min_tasks / self.cores) * self.cores,
                ceil(n_rows / self.min_task_rows),
            ),
        )

    def panels(self, n_cells: int) -> int:
        """Return the number of panels to split the models into for scoring."""
        return max(ceil(n_cells / self.panel_cells), 1)


class MatrixSize(NamedTuple):
    """Approximate size of a sparse matrix: stored cells, distinct rows and distinct columns."""

    cells: int
    rows: int
    cols: int

    @classmethod
    def of(cls, df: DataFrame, row: str, col: str) -> Self:
        return cls(*df.selectExpr(*cls.measures(row, col)).first())

    @staticmethod
    def measures(row: str, col: str) -> list[str]:
        return [
            "count(*) AS cells",
            f"approx_count_distinct({row}) AS rows",
            f"approx_count_distinct({col}) AS cols",
        ]

    @classmethod
    def dense(cls, n_rows: int, n_cols: int) -> Self:
        return cls(n_rows * n_cols, n_rows, n_cols)


def explode_range(count: Column | int) -> Column:
    """Explode each row into copies numbered 0 to ``count - 1``."""
    return explode(sequence(lit(0), lit(count - 1)))


def rebatch_on_key_boundaries(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``keys``, ending each batch at the first key boundary after ``min_rows`` rows."""
    buffer, n_buffered, last_key = [], 0, None
    for batch in filter(len, batches):
        values = np.stack([batch[key].to_numpy(zero_copy_only=False) for key in keys])
        prev_values = np.hstack(
            [values[:, :1] if last_key is None else last_key, values[:, :-1]]
        )
        boundaries = np.flatnonzero((values != prev_values).any(axis=0))
        start = 0
        last_key = values[:, -1:]
        while (
            boundary_idx := np.searchsorted(boundaries, start + min_rows - n_buffered)
        ) < len(boundaries):
            stop = int(boundaries[boundary_idx])
            output_batch = pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
            n_buffered = 0
            start = stop
            yield output_batch
        buffer.append(batch[start:])
        n_buffered += len(batch) - start
    if buffer:
        yield pa.concat_batches(buffer)


def group_by_tile(df: DataFrame, tile_id: Column, n_tiles: int) -> GroupedData:
    """Group rows by a tile id below ``n_tiles``, assigning tile n to partition n.

    Hash partitioning would give some tasks several tiles and others none, and adaptive query execution
    would coalesce tiles that are small in bytes but expensive to compute.
    """
    tiled_df = df.withColumn("tile", tile_id.cast("int"))
    return tiled_df.repartitionById(min(n_tiles, _MAX_PARTITIONS), "tile").groupBy(
        "tile"
    )
