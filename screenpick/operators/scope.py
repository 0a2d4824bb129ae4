"""Filters for a run's target users and candidate movies. A scope never filters the training data."""

from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnull, lit

from screenpick.functions.numbers import hash_bucket
from screenpick.matrix.tiling import TaskLimits, explode_range
from screenpick.operators.joins import broadcast_if_small, prepare_skew_join_lookup
from screenpick.operators.ratings import RatingSet


class IdRange(NamedTuple):
    """An inclusive range of ids from ``first`` to ``last``."""

    first: int
    last: int


Ids = IdRange | DataFrame | None


@dataclass(frozen=True)
class Scope:
    """User and movie filters: each is an id range, a DataFrame with ``user_id`` or ``movie_id``, or None for all."""

    users: Ids = None
    movies: Ids = None


FULL_SCOPE = Scope()


def restrict_scope(df: DataFrame, users: Ids = None, movies: Ids = None) -> DataFrame:
    """Filter to rows whose user and movie are in scope. Duplicate ids in a filter are ignored."""
    for key, ids in (("user_id", users), ("movie_id", movies)):
        if isinstance(ids, DataFrame):
            df = df.join(ids.select(key).distinct(), key, "left_semi").select(
                df.columns
            )
        elif ids is not None:
            df = df.where(col(key).between(*ids))
    return df


def flag_out_of_scope(df: DataFrame, scope: Scope, flag_col: str) -> DataFrame:
    """Add a boolean column that is true when the row's user or movie is out of scope."""
    flagged = df.withColumn(flag_col, lit(False))
    for key, ids in (("user_id", scope.users), ("movie_id", scope.movies)):
        if isinstance(ids, DataFrame):
            joined = flagged.join(
                prepare_skew_join_lookup(
                    ids.selectExpr(key, "true AS listed").distinct()
                ),
                key,
                "left",
            )
            flagged = joined.withColumn(
                flag_col, col(flag_col) | isnull("listed")
            ).select(flagged.columns)
        elif ids is not None:
            flagged = flagged.withColumn(
                flag_col, col(flag_col) | ~col(key).between(*ids)
            )
    return flagged


def get_max_id_count(ids: IdRange | DataFrame) -> int:
    """Return an upper bound on the number of distinct ids."""
    return ids.count() if isinstance(ids, DataFrame) else max(ids[1] - ids[0] + 1, 0)


def served(ratings: RatingSet, users: Ids) -> RatingSet:
    """Return the full rating histories of the users in scope."""
    return (
        ratings if users is None else RatingSet.of(restrict_scope(ratings.frame, users))
    )


def generate_unseen_candidates(ratings: RatingSet, movies: DataFrame) -> DataFrame:
    """Pair every user in ``ratings`` with each movie they have not rated. ``movies`` must be distinct.

    Movies are hashed into buckets of bounded size, and a user's rated movies are removed from each
    bucket before it is exploded, so the candidate pairs are never shuffled. The buckets are broadcast
    if their size in bytes is small; otherwise there are enough for a shuffle join to distribute the work.
    """
    limits = TaskLimits.of(movies.sparkSession)
    n_movies = movies.count()
    n_buckets = max(ceil(n_movies / limits.group_slice), 1)
    buckets = movies.groupBy(hash_bucket("movie_id", n_buckets).alias("bundle"))
    buckets = buckets.agg(collect_list("movie_id").alias("offered"))
    by_user = ratings.frame.repartition(
        limits.tasks(ratings.shape.rows * n_movies), "user_id"
    ).groupBy("user_id")
    return (
        by_user.agg(collect_list("movie_id").alias("seen"))
        .withColumn("bundle", explode_range(n_buckets))
        .join(
            broadcast_if_small(
                buckets, n_buckets, row_bytes=8 * (ceil(n_movies / n_buckets) + 2)
            ),
            "bundle",
        )
        .selectExpr("user_id", "explode(array_except(offered, seen)) AS movie_id")
    )
