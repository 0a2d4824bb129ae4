"""Distributed sparse matrices stored as a DataFrame of compactly encoded blocks."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit

from screenpick.matrix.routing import RoutedSide, Shards, map_shards
from screenpick.matrix.tiling import TaskLimits, MatrixSize, group_by_tile
from screenpick.operators.joins import is_broadcastable
from screenpick.sources.scratch import materialize_with_metrics, save_table

# A partial sum from one task (``part``) for one row partition (``stripe``) of a matrix.
PARTIAL_BLOCK_SCHEMA = "part bigint, stripe bigint, block binary"

# Sentinel id of an all-zero row that lists every column of a panel, for tasks that receive only a subset of the rows.
ALL_COLUMNS = -(2**63)

_TOTAL_BYTES_SQL = "coalesce(sum(octet_length(block)), 0)"

# Lower bound on the encoded size of a cell.
_MIN_CELL_BYTES = 6

# Number of Arrow batches (10,000 rows each by default) packed into one block.
_BATCHES_PER_BLOCK = 50

_HASH_PRIME = 2**31 - 1
_HASH_FACTOR = 1_327_217_885


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(key, indices)`` pair for each distinct key."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]), strict=False)


def hash_partition(ids: np.ndarray, n_partitions: int) -> np.ndarray:
    """Assign ids evenly to partitions using multiplicative hashing."""
    return (ids % _HASH_PRIME * _HASH_FACTOR % _HASH_PRIME % n_partitions).astype(
        np.min_scalar_type(n_partitions)
    )


def hash_partition_column(id_col: str, n_partitions: int) -> Column:
    """Return the column expression equivalent to :func:`hash_partition`."""
    return expr(
        f"pmod({id_col}, {_HASH_PRIME}L) * {_HASH_FACTOR} % {_HASH_PRIME} % {n_partitions}"
    )


def lookup_positions(sorted_ids: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the index of each id in ``sorted_ids``, or -1 if it is missing."""
    if not len(sorted_ids):
        return np.full(len(ids), -1)
    positions = np.minimum(np.searchsorted(sorted_ids, ids), len(sorted_ids) - 1)
    return np.where(sorted_ids[positions] == ids, positions, -1)


class Block(NamedTuple):
    """A task-local sparse matrix block in COO format. Cell n is at ``row_ids[rows[n]], col_ids[cols[n]]``."""

    row_ids: np.ndarray
    rows: np.ndarray
    col_ids: np.ndarray
    cols: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, cols: np.ndarray, *values: np.ndarray) -> Self:
        return cls(
            *np.unique(rows, return_inverse=True),
            *np.unique(cols, return_inverse=True),
            np.stack(values),
        )

    @classmethod
    def from_dense(cls, row_ids: np.ndarray, dense: np.ndarray) -> Self:
        """Build a block from every cell of a dense array, numbering the columns from 0."""
        rows, cols = np.divmod(np.arange(dense.size), dense.shape[1])
        return cls(
            row_ids, rows, np.arange(dense.shape[1]), cols, dense.reshape(1, dense.size)
        )

    def to_dense(self) -> np.ndarray:
        dense = np.zeros((len(self.row_ids), len(self.col_ids)))
        dense[self.rows, self.cols] = self.values[0]
        return dense

    @classmethod
    def from_strips(cls, strips: pa.RecordBatch) -> Self:
        """Build a block from a batch of :meth:`Matrix.strips` rows."""
        row_ids, rows = np.unique(strips["feature"].to_numpy(), return_inverse=True)
        rows = np.repeat(rows, strips["cols"].value_lengths().to_numpy())
        cols = strips["cols"].flatten().dictionary_encode()
        values = strips["values"].flatten().to_numpy()
        col_ids, col_indices = np.unique(
            cols.dictionary.to_numpy(), return_inverse=True
        )
        return cls(
            row_ids,
            rows,
            col_ids,
            col_indices[cols.indices.to_numpy()],
            values.reshape(len(rows), -1).T,
        )

    @classmethod
    def decode(cls, encoded: bytes) -> Self:
        """Deserialize a block. Its dtypes stay downcast until :meth:`merge` upcasts them."""
        buffer = io.BytesIO(encoded)
        return cls(*(np.load(buffer) for _ in cls._fields))

    @classmethod
    def join(cls, encoded_blocks: Iterable[pa.Scalar]) -> Self:
        """Decode blocks and merge them into a single block."""
        return cls.merge([cls.decode(block.as_py()) for block in encoded_blocks])

    @classmethod
    def merge(cls, blocks: Sequence[Self]) -> Self:
        if not blocks:
            return cls.of(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        row_ids = np.unique(np.concatenate([block.row_ids for block in blocks]))
        col_ids = np.unique(np.concatenate([block.col_ids for block in blocks]))
        rows = np.concatenate(
            [np.searchsorted(row_ids, block.row_ids)[block.rows] for block in blocks]
        )
        cols = np.concatenate(
            [np.searchsorted(col_ids, block.col_ids)[block.cols] for block in blocks]
        )
        return cls(
            row_ids,
            rows,
            col_ids,
            cols,
            np.hstack([block.values for block in blocks], dtype=np.float64),
        )

    @classmethod
    def total(cls, blocks: Iterable[Self], buffer_cells: int) -> Self:
        """Sum blocks incrementally, flushing the buffer once it reaches both ``buffer_cells`` and the sum's size."""
        buffer, n_summed, n_buffered = [], 0, 0
        for block in blocks:
            if n_buffered >= max(n_summed, buffer_cells):
                buffer = [cls.merge(buffer).summed()]
                n_summed, n_buffered = len(buffer[0].rows), 0
            buffer.append(block)
            n_buffered += len(block.rows)
        return cls.merge(buffer).summed()

    @classmethod
    def totals(
        cls,
        blocks: Iterable[Self],
        buffer_cells: int,
        partitioner: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[Self]:
        """Like :meth:`total`, but partitioned by row id with ``partitioner``. Decodes one partition at a time."""

        def sum_encoded(encoded_blocks: list[bytes]) -> Self:
            return cls.total(map(cls.decode, encoded_blocks), buffer_cells)

        buffers = {}
        for run in cls.runs(blocks, buffer_cells):
            for partition_id, cell_indices in group_indices_by_key(
                partitioner(run.row_ids)[run.rows]
            ):
                buffer = buffers.setdefault(partition_id, [])
                buffer.append(cls.of(*run.cells(cell_indices)).encode())
                if sum(map(len, buffer[1:])) >= len(buffer[0]):
                    buffers[partition_id] = [sum_encoded(buffer).encode()]
        return map(sum_encoded, buffers.values())

    @classmethod
    def runs(cls, blocks: Iterable[Self], min_cells: int) -> Iterator[Self]:
        """Coalesce consecutive blocks until each has at least ``min_cells`` cells. The last may be smaller."""
        buffer, n_buffered = [], 0
        for block in blocks:
            buffer.append(block)
            n_buffered += len(block.rows)
            if n_buffered >= min_cells:
                yield cls.merge(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield cls.merge(buffer)

    def encode(self) -> bytes:
        """Serialize the block using the smallest lossless dtypes, usually eight bytes per cell."""
        float32_values = self.values.astype(np.float32)
        downcast = self._replace(
            rows=self.rows.astype(np.min_scalar_type(len(self.row_ids))),
            cols=self.cols.astype(np.min_scalar_type(len(self.col_ids))),
            values=(
                float32_values
                if np.array_equal(float32_values, self.values)
                else self.values
            ),
        )
        buffer = io.BytesIO()
        for array in downcast:
            np.save(buffer, array)
        return buffer.getvalue()

    def cells(self, selection: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """Return the row ids, column ids and value arrays of the selected cells."""
        return [
            self.row_ids[self.rows[selection]],
            self.col_ids[self.cols[selection]],
            *self.values[:, selection],
        ]

    def row_leaders(self, scores: np.ndarray, k: int, margin: float) -> np.ndarray:
        """Return a mask of cells scoring at least their row's ``k``-th highest score minus ``margin``."""
        thresholds = np.full(len(self.row_ids), -np.inf)
        for row, cell_indices in group_indices_by_key(self.rows):
            if len(cell_indices) > k:
                thresholds[row] = np.partition(scores[cell_indices], -k)[-k]
        return scores >= thresholds[self.rows] - margin

    def summed(self) -> Self:
        """Sum cells with duplicate coordinates."""
        n_cols = len(self.col_ids)
        cell_keys = self.rows * n_cols + self.cols
        if len(self.row_ids) * n_cols <= 8 * len(cell_keys):
            occupied = np.zeros(len(self.row_ids) * n_cols, bool)
            occupied[cell_keys] = True
            unique_keys = used_bins = np.flatnonzero(occupied)
        else:
            unique_keys, cell_keys = np.unique(cell_keys, return_inverse=True)
            used_bins = slice(None)
        rows, cols = np.divmod(unique_keys, n_cols)
        sums = np.stack(
            [np.bincount(cell_keys, value)[used_bins] for value in self.values]
        )
        col_mask = np.bincount(cols, minlength=n_cols) > 0
        return self._replace(
            rows=rows,
            col_ids=self.col_ids[col_mask],
            cols=np.cumsum(col_mask)[cols] - 1,
            values=sums,
        )


BlockConverter = Callable[[Block], pa.RecordBatch]


@dataclass(frozen=True)
class Matrix:
    """A distributed sparse matrix with 64-bit row and column ids, and one or more values per cell.

    ``blocks`` has one binary column, ``block``, and each cell belongs to exactly one block. ``shape`` is only used
    to size tasks. ``n_bytes`` is the exact size of the blocks, known once they are materialized.

    If the final aggregation is still pending, ``while_summing`` fuses a block conversion into it. A separate step
    would start a second Python worker per core, and all of those workers stay alive.
    """

    blocks: DataFrame
    shape: MatrixSize
    n_bytes: int | None = None
    while_summing: Callable[[BlockConverter, str, bool], DataFrame] | None = None

    @classmethod
    def from_cells(cls, cells: DataFrame, shape: MatrixSize | None = None) -> Self:
        """Build a matrix from a DataFrame of row id, column id and value.

        If ``shape`` is omitted, the matrix is materialized and its shape is measured in the same pass.
        """

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
                yield pa.record_batch(
                    {
                        "block": [
                            Block.of(
                                *(column.to_numpy() for column in batch.columns)
                            ).encode()
                        ]
                    }
                )

        cells = cells.toDF("row", "col", "value").selectExpr(
            "bigint(row)", "bigint(col)", "double(value)"
        )
        if shape is not None:
            return cls(cells.mapInArrow(pack, "block binary"), shape)
        stats = Observation()
        blocks = cells.observe(
            stats, *map(expr, MatrixSize.measures("row", "col"))
        ).mapInArrow(pack, "block binary")
        blocks, n_bytes = materialize_with_metrics(blocks, _TOTAL_BYTES_SQL)
        return cls(blocks, MatrixSize(*stats.get.values()), n_bytes)

    @classmethod
    def from_partials(
        cls, partials: DataFrame, n_parts: int, n_stripes: int, shape: MatrixSize
    ) -> Self:
        """Tree-aggregate partial blocks into one block per stripe. Each task sums its input as a stream."""
        limits = TaskLimits.of(partials.sparkSession)
        n_chunks = ceil(shape.cells / (n_stripes * limits.run_rows))

        def sum_batches(
            batches: Iterable[pa.RecordBatch], in_pieces: bool = False
        ) -> Iterable[Block]:
            blocks = (
                Block.decode(encoded.as_py())
                for batch in batches
                for encoded in batch["block"]
            )
            if not in_pieces or n_chunks <= 1:
                return [Block.total(blocks, limits.run_rows)]
            return Block.totals(
                blocks,
                limits.run_rows,
                lambda ids: hash_partition(ids, n_chunks * n_stripes) // n_stripes,
            )

        def sum_tile(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            part, stripe = divmod(key[0].as_py(), n_stripes)
            for total in sum_batches(batches):
                yield pa.record_batch(
                    {"part": [part], "stripe": [stripe], "block": [total.encode()]}
                )

        def sum_and_convert(
            convert: BlockConverter, schema: str, in_pieces: bool = False
        ) -> DataFrame:
            def finalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                yield from map(convert, sum_batches(batches, in_pieces))

            return tiles.applyInArrow(finalize, schema)

        while True:
            n_parts = ceil(n_parts / limits.fan_in)
            merged = partials.withColumn("part", F.col("part") % n_parts)
            tiles = group_by_tile(
                merged, expr(f"part * {n_stripes} + stripe"), n_parts * n_stripes
            )
            if n_parts == 1:
                return cls(
                    sum_and_convert(_block_to_batch, "block binary"),
                    shape,
                    while_summing=sum_and_convert,
                )
            partials = tiles.applyInArrow(sum_tile, PARTIAL_BLOCK_SCHEMA)

    def to_cells(
        self,
        row: str,
        col: str,
        *value_cols: str,
        keep: Callable[[Block], np.ndarray] | None = None,
    ) -> DataFrame:
        """Return a DataFrame with one row per cell, using the given column names. Values are doubles.

        ``keep`` filters each block's cells before they are expanded to rows, which is far cheaper than filtering after.
        """
        names = [row, col, *value_cols]

        def unpack(block: Block) -> pa.RecordBatch:
            return pa.record_batch(
                block.cells(keep(block)) if keep else block.cells(), names
            )

        schema = ", ".join(
            [
                f"{row} bigint",
                f"{col} bigint",
                *(f"{name} double" for name in value_cols),
            ]
        )
        return self.each_block(unpack, schema, in_pieces=True)

    def map_blocks(
        self, transform: Callable[[Block], Block], shape: MatrixSize
    ) -> Self:
        """Apply ``transform`` to each block. ``shape`` is the estimated size of the resulting matrix."""
        return type(self)(
            self.each_block(
                lambda block: _block_to_batch(transform(block)), "block binary"
            ),
            shape,
        )

    def times(self, vectors: DataFrame, n_ids: int) -> DataFrame:
        """Return ``(row, products, total)``: each row's dot product with each vector, and its unweighted sum.

        ``vectors`` has an id column with at most ``n_ids`` ids, then one column per vector. Missing ids count as 0.
        Each matrix row must be contained in a single block, as it is in the output of ``pair_sums``.
        """

        def multiply(block: Block, factors: np.ndarray) -> pa.RecordBatch:
            products = np.array(
                [
                    np.bincount(block.rows, block.values[0] * vector[block.cols])
                    for vector in factors
                ]
            )
            lists = pa.ListArray.from_arrays(
                np.arange(len(block.row_ids) + 1) * len(factors), products.T.ravel()
            )
            row_sums = np.bincount(block.rows, block.values[0])
            return pa.record_batch(
                [block.row_ids, lists, row_sums], ["row", "products", "total"]
            )

        return self._with_columns(
            vectors, n_ids, multiply, "row bigint, products array<double>, total double"
        )

    def with_column_values(self, lookup_df: DataFrame, n_ids: int) -> Self:
        """Append values to each cell from ``lookup_df``, which holds a column id followed by those values."""

        def append_values(block: Block, values: np.ndarray) -> pa.RecordBatch:
            return _block_to_batch(
                block._replace(values=np.vstack([block.values, values[:, block.cols]]))
            )

        enriched = type(self)(
            self._with_columns(lookup_df, n_ids, append_values, "block binary"),
            self.shape,
        )
        return (
            enriched if is_broadcastable(lookup_df, n_ids) else enriched.materialized()
        )

    def column_figures(self) -> DataFrame:
        """Return ``(col, total, n_cells)``: each column's sum and cell count, with one row per block containing it."""

        def compute_stats(block: Block) -> pa.RecordBatch:
            stats = [
                np.bincount(block.cols, weights, len(block.col_ids))
                for weights in (block.values[0], None)
            ]
            return pa.record_batch([block.col_ids, *stats], ["col", "total", "n_cells"])

        return self.each_block(
            compute_stats, "col bigint, total double, n_cells bigint"
        )

    def strips(
        self,
        panel_fn: Callable[[Block], np.ndarray] | None = None,
        *,
        bare: bool = False,
    ) -> DataFrame:
        """Group cells by row and panel into ``(feature, panel, cols, values)``, the format used to route rows.

        ``panel_fn`` assigns each cell of a block to a panel (0 by default) and must depend only on the column.
        By default, strips hold each cell's first value and include the ``ALL_COLUMNS`` sentinel row.
        With ``bare``, they hold all values and omit the sentinel.
        """

        def assign_panels(block: Block) -> np.ndarray:
            return (
                panel_fn(block).astype(np.int32)
                if panel_fn
                else np.zeros(len(block.rows), np.int32)
            )

        def to_strips(block: Block) -> pa.RecordBatch:
            panel = assign_panels(block)
            strip_keys = block.rows * (int(panel.max(initial=0)) + 1) + panel
            order = np.argsort(strip_keys, kind="stable")
            starts = np.flatnonzero(np.diff(strip_keys[order], prepend=-1))
            row, col, *values = block.cells(order)
            offsets = np.append(starts, len(order))
            values = np.column_stack(values if bare else values[:1])
            lists = map(
                pa.ListArray.from_arrays,
                (offsets, offsets * values.shape[1]),
                (col, values.ravel()),
            )
            return pa.record_batch(
                [row[starts], panel[order[starts]], *lists],
                ["feature", "panel", "cols", "values"],
            )

        def list_panel_columns(block: Block) -> pa.RecordBatch:
            panel = np.full(len(block.col_ids), -1, np.int32)
            panel[block.cols] = assign_panels(block)
            return pa.record_batch([panel, block.col_ids], ["panel", "col"]).filter(
                panel >= 0
            )

        strips = self.each_block(
            to_strips,
            "feature bigint, panel int, cols array<bigint>, values array<double>",
        )
        if bare:
            return strips
        panels = self.each_block(list_panel_columns, "panel int, col bigint").groupBy(
            "panel"
        )
        panels = panels.agg(collect_set("col").alias("cols"))
        return strips.union(
            panels.select(
                lit(ALL_COLUMNS), "panel", "cols", expr("array_repeat(0D, size(cols))")
            )
        )

    def materialized(self) -> Self:
        """Materialize the matrix for reuse and record its size."""
        if self.n_bytes is not None:
            return self
        blocks, n_bytes = materialize_with_metrics(self.blocks, _TOTAL_BYTES_SQL)
        n_cells = min(self.shape.cells, n_bytes // _MIN_CELL_BYTES)
        return type(self)(blocks, self.shape._replace(cells=n_cells), n_bytes)

    def save(self, path: str) -> Self:
        """Write the matrix and its size metadata to a new directory, for :meth:`load` to read in any later run."""
        matrix = self.materialized()
        metadata = (
            lit([*matrix.shape, matrix.n_bytes]).cast("array<bigint>").alias("measures")
        )
        self.blocks.sparkSession.range(1, numPartitions=1).select(
            metadata
        ).write.parquet(f"{path}/measures")
        return type(self)(
            save_table(matrix.blocks, f"{path}/blocks"), matrix.shape, matrix.n_bytes
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        *shape, n_bytes = (
            spark.read.schema("measures array<bigint>")
            .parquet(f"{path}/measures")
            .first()
            .measures
        )
        return cls(
            spark.read.schema("block binary").parquet(f"{path}/blocks"),
            MatrixSize(*shape),
            n_bytes,
        )

    def filled_cells(self) -> Self | DataFrame:
        """Return the materialized matrix if broadcastable, else its bare strips, for tasks that only sum cells."""
        return self if self.broadcast else self.strips(bare=True)

    @cached_property
    def broadcast(self) -> Broadcast | None:
        """A broadcast of the encoded blocks, or None if the matrix is not materialized or exceeds the size limit."""
        spark = self.blocks.sparkSession
        if self.n_bytes is None or self.n_bytes > TaskLimits.of(spark).broadcast_bytes:
            return None
        return spark.sparkContext.broadcast(self.blocks.toArrow()["block"])

    def each_block(
        self, convert: BlockConverter, schema: str, *, in_pieces: bool = False
    ) -> DataFrame:
        """Apply ``convert`` to each block and return the output as a DataFrame.

        Set ``in_pieces`` if ``convert`` handles rows independently. Blocks with a pending aggregation are then
        decoded in chunks of complete rows, about ``run_rows`` cells each, rather than all at once.
        """
        if self.while_summing:
            return self.while_summing(convert, schema, in_pieces)

        def convert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                convert(Block.join([encoded]))
                for batch in batches
                for encoded in batch["block"]
            )

        return self.blocks.mapInArrow(convert_batches, schema)

    def _with_columns(
        self,
        lookup_df: DataFrame,
        n_ids: int,
        convert: Callable[[Block, np.ndarray], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Apply ``convert`` to each block and its columns' values from ``lookup_df``, using 0 for missing ids."""

        def lookup_and_convert(block: Block, table: pa.Table) -> pa.RecordBatch:
            ids, *values = (column.to_numpy() for column in table.columns)
            return convert(
                block,
                np.pad(values, [(0, 0), (0, 1)])[
                    :, lookup_positions(ids, block.col_ids)
                ],
            )

        def extract_col_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile, encoded in (
                row
                for batch in batches
                for row in zip(batch["tile"], batch["block"], strict=True)
            ):
                ids = Block.join([encoded]).col_ids
                yield pa.record_batch({"tile": pa.repeat(tile, len(ids)), "col": ids})

        def convert_shard(
            blocks: pa.Table, batches: Iterable[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            table = (
                pa.Table.from_batches(batches, blocks.schema)
                .select(names)
                .sort_by("col")
            )
            return (
                lookup_and_convert(Block.join([encoded]), table)
                for encoded in blocks["block"]
            )

        spark = lookup_df.sparkSession
        names = ["col", *(f"value_{n}" for n in range(1, len(lookup_df.columns)))]
        lookup_df = lookup_df.toDF(*names).selectExpr(
            "bigint(col) AS col", *(f"double({n}) AS {n}" for n in names[1:])
        )
        if is_broadcastable(lookup_df, n_ids):
            broadcast_lookup = spark.sparkContext.broadcast(
                lookup_df.toArrow().sort_by("col").combine_chunks()
            )
            return self.each_block(
                lambda block: lookup_and_convert(block, broadcast_lookup.value), schema
            )
        shards = Shards.by_hash(
            self.materialized().blocks,
            "block",
            TaskLimits.of(spark).tasks(self.shape.cells),
            True,
        )
        side = RoutedSide(
            lookup_df,
            lambda blocks: blocks.mapInArrow(extract_col_ids, "tile int, col bigint"),
        )
        return map_shards(shards, convert_shard, schema, side)


def _block_to_batch(block: Block) -> pa.RecordBatch:
    return pa.record_batch({"block": [block.encode()]})
