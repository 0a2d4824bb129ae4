"""Join strategy hints for cases where Spark's size estimates are unreliable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from screenpick.matrix.tiling import TaskLimits
from screenpick.sources.scratch import materialize_with_metrics

# Per-row and per-value overhead of a broadcast table, excluding variable-length contents.
_ROW_BYTES, _VALUE_BYTES = 48, 8


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the input is not broadcast.

    Spark estimates Parquet tables by compressed size, so millions of ratings can look small enough to broadcast.
    """
    return df.hint("merge")


def is_broadcastable(df: DataFrame, n_rows: int, row_bytes: int | None = None) -> bool:
    """Return whether a DataFrame of at most ``n_rows`` rows fits within the broadcast size limit.

    Variable-length columns are measured with a scan, unless ``row_bytes`` gives an upper bound on a row's data size.
    """
    available_bytes = (
        TaskLimits.of(df.sparkSession).broadcast_bytes - n_rows * _ROW_BYTES
    )
    row_bytes = row_bytes or _get_fixed_byte_size(df.schema)
    if row_bytes or available_bytes < 0:
        return n_rows * (row_bytes or 0) <= available_bytes
    rows = df.select(struct("*").alias("row"))
    return (
        rows.select(
            zeroifnull(F.sum(_estimate_byte_size(col("row"), df.schema)))
        ).first()[0]
        <= available_bytes
    )


def broadcast_if_small(
    df: DataFrame, n_rows: int, row_bytes: int | None = None
) -> DataFrame:
    """Hint a broadcast join if :func:`is_broadcastable` allows it, and a shuffle join otherwise."""
    return (
        broadcast(df)
        if is_broadcastable(df, n_rows, row_bytes)
        else hint_shuffle_join(df)
    )


def prepare_skew_join_lookup(
    lookup: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Prepare per-key aggregates for a join with a table that may have skewed keys.

    Adaptive query execution cannot split a skewed partition while the other side is still being aggregated
    by the join key. Once materialized, the lookup is broadcast if small; otherwise the skewed partition is
    split. Materialization is skipped if ``max_rows`` already guarantees that the lookup is broadcastable.
    """
    if (
        max_rows is not None
        and _get_fixed_byte_size(lookup.schema)
        and is_broadcastable(lookup, max_rows)
    ):
        return broadcast(lookup)
    return broadcast_if_small(*materialize_with_metrics(lookup, "count(*)"))


def _get_fixed_byte_size(data_type: DataType) -> int | None:
    """Return the size in bytes of a fixed-width type, or None for a variable-length type."""
    if isinstance(data_type, StructType):
        sizes = [_get_fixed_byte_size(field.dataType) for field in data_type]
        return sum(sizes) if all(sizes) else None
    return (
        None
        if isinstance(data_type, StringType | BinaryType | ArrayType | MapType)
        else _VALUE_BYTES
    )


def _estimate_byte_size(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            _estimate_byte_size(value[field.name], field.dataType)
            for field in data_type
        )
    content_bytes = zero = lit(0).cast("bigint")
    if isinstance(data_type, MapType):
        key_bytes = _estimate_byte_size(map_keys(value), ArrayType(data_type.keyType))
        content_bytes = key_bytes + _estimate_byte_size(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = aggregate(
            value,
            zero,
            lambda acc, element: acc
            + _estimate_byte_size(element, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        content_bytes = octet_length(value)
    return coalesce(content_bytes, zero) + _VALUE_BYTES
