"""Persistent storage for current ratings."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from screenpick.functions.numbers import fingerprint
from screenpick.matrix.tiling import TaskLimits
from screenpick.operators.joins import hint_shuffle_join
from screenpick.operators.ratings import (
    PAIR_KEYS,
    current_ratings,
    get_invalid_ratings,
    get_latest_ratings,
    get_valid_ratings,
)
from screenpick.session import run_concurrently
from screenpick.sources.stored import StoredTable
from screenpick.sources.tables import RATING_SCHEMA


def _get_latest_valid_ratings(rows: DataFrame) -> DataFrame:
    return get_latest_ratings(get_valid_ratings(rows), PAIR_KEYS)


def get_current_ratings_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table of current ratings whose batch writes are idempotent and order-independent."""
    return StoredTable(
        spark, path, RATING_SCHEMA, _get_latest_valid_ratings, by_user=True
    )


def save_current_ratings(rating_log: DataFrame, store_dir: str) -> DataFrame:
    """Write a log's current ratings to ``<store_dir>/current`` and its invalid rows to ``<store_dir>/rejected``.

    Overwrites both tables. Returns the saved ratings, with each pair's valid row count before
    deduplication in ``n_rows``.
    """
    store = RatingStore(rating_log.sparkSession, store_dir)
    run_concurrently(
        store.spark,
        lambda: store.current.replace(current_ratings(rating_log, with_count=True)),
        lambda: store.rejected.replace(get_invalid_ratings(rating_log)),
    )
    return store.current.read()


def _get_latest_with_counts(rows: DataFrame) -> DataFrame:
    return get_latest_ratings(rows, PAIR_KEYS, "max(n_rows) AS n_rows")


class RatingStore:
    """Upserts rating batches into a directory that is empty or was initialised by :func:`save_current_ratings`.

    ``n_rows`` keeps its value from the initial load and is null for pairs inserted later.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        schema = f"{RATING_SCHEMA}, n_rows bigint"
        self.current = StoredTable(
            spark, f"{store_dir}/current", schema, _get_latest_with_counts, by_user=True
        )
        self.rejected = StoredTable(
            spark, f"{store_dir}/rejected", f"{RATING_SCHEMA}, delivery bigint"
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert raw ratings, keeping the latest for each user-movie pair regardless of arrival order.

        Invalid rows, including duplicates, are quarantined once per ``delivery``. If that column is missing,
        the input is treated as a single batch identified by a fingerprint of its contents.
        """
        invalid, quarantined = get_invalid_ratings(updates), self.rejected.read()
        if "delivery" not in updates.columns:
            invalid = invalid.withColumn(
                "delivery",
                updates.agg(fingerprint(*PAIR_KEYS, "rating", "ts")).scalar(),
            )
        invalid = invalid.withColumn("delivery", col("delivery").cast("bigint")).select(
            quarantined.columns
        )
        run_concurrently(
            self.spark,
            lambda: self.current.add(current_ratings(updates)),
            lambda: self.rejected.add(invalid.exceptAll(quarantined)),
        )

    def copy_without(self, users: DataFrame, target: Self) -> None:
        """Copy current and quarantined ratings to an empty store, excluding the given users."""
        self.current.copy_without(users, target.current)
        self.rejected.copy_without(users, target.rejected)

    def changes_since(self, version: int) -> DataFrame:
        """Return current ratings with each pair's ``outcome`` since ``version``: inserted, updated or kept."""
        previous = self.current.read(version).selectExpr(
            *PAIR_KEYS, "rating AS old_rating", "ts AS old_ts"
        )
        latest, limits = self.current.read(), TaskLimits.of(self.spark)
        if (n_rows := latest.count() + previous.count()) > limits.task_rows:
            latest, previous = (
                df.repartition(limits.tasks(n_rows), *PAIR_KEYS)
                for df in (latest, previous)
            )
        outcome = """CASE WHEN old_rating IS NULL THEN 'inserted'
                          WHEN rating = old_rating AND ts <=> old_ts THEN 'kept'
                          ELSE 'updated' END AS outcome"""
        return latest.join(hint_shuffle_join(previous), PAIR_KEYS, "left").selectExpr(
            *PAIR_KEYS, "rating", "ts", outcome
        )
