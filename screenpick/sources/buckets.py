"""Parquet tables sorted and range-bucketed by user ID for efficient user lookups.

Each bucket is a folder named after the lower bound of its ID range. Its files use small pages, for which Parquet
stores min/max user IDs. A lookup of a few users reads only the matching buckets, and only the matching pages in them.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, count
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from screenpick.matrix.tiling import TaskLimits
from screenpick.sources import files
from screenpick.sources.scratch import materialize_with_metrics

MIN_ID = -(2**63)

_BUCKET_COLUMN = "first_user"
_PARQUET_OPTIONS = {
    "parquet.block.size": 2**24,
    "parquet.page.row.count.limit": 512,
    # With dictionary encoding, reading any single page would require loading the entire dictionary.
    "parquet.enable.dictionary#user_id": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}

# Limits for pushing user IDs down as predicates: minimum table bytes per ID, and maximum number of IDs.
_BYTES_PER_NAMED_USER = 2**13
_MOST_NAMED_USERS = 4_096

# A long IN list is pushed down to Parquet only as a min/max range, so each scan gets a short list of equalities.
_USERS_PER_SCAN = 64

_SAMPLES_PER_BUCKET = 32


def scan_parquet(
    spark: SparkSession, schema: str, folders: Collection[str]
) -> DataFrame:
    """Recursively read all Parquet files under the given folders."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*folders, recursiveFileLookup=True)


def list_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """Map each bucket's lower bound to its path. An unpartitioned folder is a single bucket covering all users."""
    name_parts = (name.partition("=") for name in files.list_names(spark, path))
    return {
        int(bound): f"{path}/{_BUCKET_COLUMN}={bound}"
        for name, _, bound in name_parts
        if name == _BUCKET_COLUMN
    } or {MIN_ID: path}


@dataclass(frozen=True)
class Buckets:
    """The buckets of one table, possibly spread across several folders. An empty mapping is an empty table."""

    spark: SparkSession
    schema: str
    folders: Mapping[int, str]

    def read(self, lower_bounds: Collection[int] | None = None) -> DataFrame:
        """Read the buckets with the given lower bounds, or all buckets by default."""
        selected_bounds = self.folders if lower_bounds is None else lower_bounds
        return scan_parquet(
            self.spark, self.schema, [self.folders[bound] for bound in selected_bounds]
        )

    def holding(self, users: DataFrame) -> set[int]:
        """Return the lower bounds of the buckets covering ``users``. A table's only bucket is always returned."""
        if len(self.folders) < 2:
            return set(self.folders)
        return {
            bound
            for (bound,) in users.select(_build_bucket_column(sorted(self.folders)))
            .distinct()
            .collect()
        }

    def read_around(self, users: DataFrame) -> DataFrame:
        """Read a superset of the rows for ``users``, using bucket pruning and, if worthwhile, predicate pushdown."""
        if not self.folders:
            return self.read()
        estimated_bytes = files.size(self.spark, self.folders[max(self.folders)]) * len(
            self.folders
        )
        max_pushdown_ids = min(
            estimated_bytes // _BYTES_PER_NAMED_USER, _MOST_NAMED_USERS
        )
        user_ids = sorted(
            user_id
            for (user_id,) in users.select("user_id")
            .dropna()
            .distinct()
            .take(max_pushdown_ids + 1)
        )
        if len(user_ids) > max_pushdown_ids:
            return self.read(self.holding(users))
        lower_bounds = np.array(sorted(self.folders))
        scans = (
            self.read(set(_find_lower_bounds(lower_bounds, batch).tolist())).where(
                " OR ".join(f"user_id = {user_id}L" for user_id in batch)
            )
            for batch in batched(user_ids, _USERS_PER_SCAN)
        )
        return reduce(DataFrame.union, scans, self.read(()))

    def not_named_after(self, deleted_users: DataFrame) -> Self:
        """Return these buckets with any lower bound that equals a deleted user's ID moved to the next non-deleted ID."""
        if len(self.folders) < 2:
            return self
        deleted_ids = set(
            deleted_users.select("user_id").toArrow()["user_id"].to_pylist()
        ) - {MIN_ID}
        folders = {}
        for bound, folder in sorted(self.folders.items()):
            folders[
                next(
                    candidate
                    for candidate in count(bound)
                    if candidate not in deleted_ids
                )
            ] = folder
        return replace(self, folders=folders)

    def write(
        self,
        rows: DataFrame,
        path: str,
        replaced: Collection[int] = (),
        in_place: DataFrame | None = None,
    ) -> None:
        """Write the new ``rows`` of the ``replaced`` buckets to ``path``, splitting oversized buckets.

        ``in_place`` holds rows scanned directly from other buckets, which are written without a shuffle.
        """
        size_exprs = (
            f"coalesce(sum(octet_length(`{name}`)), 0)"
            for name, dtype in rows.dtypes
            if dtype == "string"
        )
        rows, n_rows, *string_bytes = materialize_with_metrics(
            rows, "count(*)", *size_exprs
        )
        n_bytes = sum(string_bytes)
        lower_bounds = _split_oversized_buckets(
            sorted(self.folders) or [MIN_ID], rows, n_rows
        )
        if len(lower_bounds) == 1:
            rows = _range_partition_by_user(rows, n_rows, n_bytes)
            all_rows = rows if in_place is None else rows.unionByName(in_place)
            all_rows.sortWithinPartitions("user_id").write.options(
                **_PARQUET_OPTIONS
            ).parquet(path)
            return
        # A bucket that is now empty still needs a folder, or readers would fall back to its previous version.
        for bound in replaced or [MIN_ID]:
            files.make_folder(self.spark, f"{path}/{_BUCKET_COLUMN}={bound}")
        limits = TaskLimits.of(self.spark)
        n_buckets = max(len(replaced) + len(lower_bounds) - len(self.folders), 1)
        # Write one file per bucket if a bucket fits in a task even at twice its target size.
        if (
            2 * limits.bucket_rows <= limits.task_rows
            and n_bytes <= n_buckets * limits.task_bytes
        ):
            partitioned = rows.withColumn(
                _BUCKET_COLUMN, _build_bucket_column(lower_bounds)
            ).repartitionByRange(n_buckets, _BUCKET_COLUMN)
        else:
            partitioned = _range_partition_by_user(rows, n_rows, n_bytes).withColumn(
                _BUCKET_COLUMN, _build_bucket_column(lower_bounds)
            )
        if in_place is not None:
            partitioned = partitioned.unionByName(
                in_place.withColumn(_BUCKET_COLUMN, _build_bucket_column(lower_bounds))
            )
        partitioned.sortWithinPartitions(_BUCKET_COLUMN, "user_id").write.options(
            **_PARQUET_OPTIONS
        ).parquet(path, "append", _BUCKET_COLUMN)


def _range_partition_by_user(rows: DataFrame, n_rows: int, n_bytes: int) -> DataFrame:
    """Range-partition materialized rows by user, bounding partition size. A bucket or skewed user may span partitions."""
    limits = TaskLimits.of(rows.sparkSession)
    n_partitions = ceil(
        max(
            n_rows / min(limits.task_rows, limits.bucket_rows),
            n_bytes / limits.task_bytes,
        )
    )
    if n_partitions < 2:
        return rows.repartition(1)
    return rows.repartitionByRange(n_partitions, "user_id", xxhash64(*rows.columns))


def _find_lower_bounds(
    lower_bounds: np.ndarray, user_ids: Sequence[int] | np.ndarray
) -> np.ndarray:
    return lower_bounds[np.searchsorted(lower_bounds, user_ids, "right") - 1]


def _build_bucket_column(lower_bounds: Sequence[int]) -> Column:
    """Map each ``user_id`` to its bucket's lower bound. Uses a UDF because Spark has no built-in binary search."""
    bounds_array = np.array(lower_bounds)

    @arrow_udf("bigint")
    def assign_bucket(user_ids: pa.Array) -> pa.Array:
        return pa.array(
            _find_lower_bounds(bounds_array, user_ids.fill_null(MIN_ID).to_numpy())
        )

    return assign_bucket(col("user_id").cast("bigint"))


def _split_oversized_buckets(
    lower_bounds: list[int], rows: DataFrame, n_rows: int
) -> list[int]:
    """Return the lower bounds plus split points for buckets that a sample shows have reached twice the target size."""
    target_rows = TaskLimits.of(rows.sparkSession).bucket_rows
    if n_rows < 2 * target_rows:
        return lower_bounds
    samples_per_bucket = min(_SAMPLES_PER_BUCKET, target_rows)
    new_bounds = set(lower_bounds)
    sample = np.sort(
        rows.select("user_id")
        .dropna()
        .sample(samples_per_bucket / target_rows, seed=0)
        .toArrow()["user_id"]
        .to_numpy()
    )
    for bucket_sample in np.split(sample, np.searchsorted(sample, lower_bounds[1:])):
        new_bounds.update(
            int(chunk[0])
            for chunk in np.array_split(
                bucket_sample, max(len(bucket_sample) // samples_per_bucket, 1)
            )[1:]
        )
    return sorted(new_bounds)
