"""Validation, deduplication and preparation of the raw rating log for the recommenders."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    sort_array,
    struct,
)

from screenpick.functions.ratings import (
    LIKE_THRESHOLD,
    is_valid_rating,
    polarity,
    unpack_rating,
    recency_key,
    unpack_timestamp,
)
from screenpick.matrix.tiling import MatrixSize
from screenpick.operators.grouping import reduce_by_key
from screenpick.sources.scratch import materialize_with_metrics

PAIR_KEYS = ["user_id", "movie_id"]


def get_valid_ratings(log: DataFrame) -> DataFrame:
    return log.where(is_valid_rating())


def get_invalid_ratings(log: DataFrame) -> DataFrame:
    return log.where(~is_valid_rating())


def rated_pairs(log: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs that have a valid rating."""
    return reduce_by_key(
        get_valid_ratings(log).select(PAIR_KEYS), PAIR_KEYS, DataFrame.distinct
    )


def current_ratings(log: DataFrame, *, with_count: bool = False) -> DataFrame:
    """Return the latest valid rating per user-movie pair. Null ``ts`` sorts oldest; ties go to the highest rating.

    ``with_count`` adds ``n_rows``, the pair's valid row count. Heavily duplicated pairs are pre-aggregated
    before the shuffle. The result has at most one row per user and movie, however skewed the log is,
    so downstream per-user steps are bounded by the number of movies.
    """
    agg_exprs = ["count(*) AS n_rows"] if with_count else []
    return reduce_by_key(
        get_valid_ratings(log),
        PAIR_KEYS,
        lambda df: get_latest_ratings(df, PAIR_KEYS, *agg_exprs),
    )


def get_latest_ratings(
    df: DataFrame, keys: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Return the latest ``rating`` and ``ts`` per key, followed by the SQL ``agg_exprs`` over all of the key's rows."""
    latest = df.groupBy(*keys).agg(
        F.max(recency_key()).alias("latest"), *map(expr, agg_exprs)
    )
    agg_cols = latest.columns[len(keys) + 1 :]
    return latest.select(
        *keys,
        unpack_rating("latest").alias("rating"),
        unpack_timestamp("latest").alias("ts"),
        *agg_cols
    )


@dataclass(frozen=True)
class RatingSet:
    """Materialized ratings, unique per user and movie, with their matrix size so that operators can reread and tile them."""

    frame: DataFrame
    shape: MatrixSize

    @classmethod
    def current(cls, log: DataFrame) -> Self:
        """Build a rating set from the latest valid ratings in a raw log."""
        return cls.of(current_ratings(log).drop("ts"))

    @classmethod
    def of(cls, ratings: DataFrame) -> Self:
        """Materialize ratings that are already deduplicated by user and movie."""
        materialized, *sizes = materialize_with_metrics(
            ratings, *MatrixSize.measures(*PAIR_KEYS)
        )
        return cls(materialized, MatrixSize(*sizes))

    @classmethod
    def saved(cls, table: DataFrame) -> Self:
        """Wrap deduplicated ratings that are already cheap to reread."""
        return cls(table, MatrixSize.of(table, *PAIR_KEYS))

    def where(self, condition: Column | str) -> Self:
        """Filter the ratings, keeping the original shape for tiling. Intended for filters that retain a large share."""
        return replace(self, frame=self.frame.where(condition))


def with_polarity(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Add ``polarity``: +1 for a rating at or above the threshold, otherwise -1."""
    return ratings.withColumn("polarity", polarity(threshold))


def compute_net_polarity(votes: DataFrame) -> DataFrame:
    """Return the vote count and summed polarity for each user-movie pair."""
    return votes.groupBy(PAIR_KEYS).agg(
        count("*").alias("n_votes"), F.sum("polarity").alias("polarity")
    )


def build_user_histories(ratings: DataFrame) -> DataFrame:
    """Collect each user's current ratings into a ``history`` array of ``(movie_id, rating)``, sorted by movie id."""
    return ratings.groupBy("user_id").agg(
        sort_array(collect_list(struct("movie_id", "rating"))).alias("history")
    )


def split_holdout(log: DataFrame, divisor: int = 5) -> DataFrame:
    """Return current ratings with each user's latest ``1 / divisor`` flagged ``held_out``, for a temporal train/test split."""
    window = Window.partitionBy("user_id")
    rank = row_number().over(window.orderBy(desc_nulls_last("ts"), desc("movie_id")))
    return current_ratings(log).select(
        *PAIR_KEYS,
        "rating",
        (rank * divisor <= count("*").over(window)).alias("held_out")
    )
