"""Global row numbering for large tables without shuffling to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
)

from screenpick.sources.scratch import materialize

# monotonically_increasing_id() stores the row offset in this many low bits, and the partition id above them.
_ROW_OFFSET_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a consecutive row number. Sorted partitions are numbered independently; only their row counts are collected."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS)
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    partition_offset = get(
        expr(f"array({', '.join(map(str, offsets))})"), partition_id.cast("int")
    )
    return sorted_df.withColumn(
        output_col, partition_offset + col(output_col) % 2**_ROW_OFFSET_BITS
    )
