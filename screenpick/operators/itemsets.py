"""Frequent itemset mining over the movies that users liked.

Itemsets are generated level by level (Apriori), and their support is counted with user bitmaps. A user's
likes are never expanded into subsets, so long or duplicated histories cost no more than short ones. FP-growth
is avoided because it cannot cap the itemset size: a few duplicates of one long history make all its subsets frequent.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, product

from screenpick.matrix.blocks import lookup_positions
from screenpick.matrix.routing import RoutedSide, Shards, map_shards_with_side
from screenpick.matrix.tiling import TaskLimits
from screenpick.operators.cooccurrence import (
    build_cooccurrence_matrix,
    to_cooccurrence_table,
    count_raters,
)
from screenpick.operators.ratings import RatingSet
from screenpick.operators.scope import restrict_scope
from screenpick.sources.scratch import materialize, materialize_with_metrics

# Number of bitmap words that a task intersects at a time.
_WORDS_PER_CHUNK = 100_000


def find_frequent_itemsets(
    likes: RatingSet, max_size: int = 4, min_users: int = 10, support_divisor: int = 200
) -> DataFrame:
    """Return ``(movies, n_users, lift)`` for each itemset that meets the minimum support.

    An itemset must be liked by at least ``min_users`` users and at least ``1 / support_divisor`` of all users.
    ``movies`` is a sorted array of 2 to ``max_size`` ids. ``lift`` is the ratio of the observed support
    to the support expected if likes were independent.
    """
    n_users = likes.frame.select("user_id").distinct().count()
    min_support = max(min_users, ceil(n_users / support_divisor))
    frequent_movies = materialize(
        count_raters(likes.frame).where(col("n_raters") >= min_support)
    )
    likes = RatingSet(restrict_scope(likes.frame, movies=frequent_movies), likes.shape)

    pairs = to_cooccurrence_table(build_cooccurrence_matrix(likes)).where(
        f"movie_a < movie_b AND n_users >= {min_support}"
    )
    itemsets = level = materialize(
        pairs.selectExpr("array(movie_a, movie_b) AS movies", "n_users")
    )
    for size in range(3, max_size + 1):
        level = materialize(
            _count_support(_generate_candidate_itemsets(level, size), likes).where(
                f"n_users >= {min_support}"
            )
        )
        itemsets = itemsets.union(level)

    expected_support = product(col("n_raters") / n_users) * n_users
    items = itemsets.withColumn("movie_id", explode("movies")).join(
        frequent_movies, "movie_id"
    )
    return items.groupBy("movies", "n_users").agg(
        (col("n_users") / expected_support).alias("lift")
    )


def _generate_candidate_itemsets(previous_level: DataFrame, size: int) -> DataFrame:
    """Generate the itemsets of ``size`` movies whose subsets of ``size - 1`` are all in ``previous_level``."""
    left = previous_level.selectExpr(
        "movies", f"slice(movies, 2, {size - 2}) AS overlap"
    )
    right = previous_level.selectExpr(
        f"slice(movies, 1, {size - 2}) AS overlap", "element_at(movies, -1) AS last"
    )
    candidates = left.join(right, "overlap").selectExpr(
        "array_append(movies, last) AS movies"
    )
    frequent_subsets = previous_level.selectExpr("movies AS subset")
    for index in range(1, size - 1):
        candidates = candidates.join(
            frequent_subsets,
            expr(f"array_remove(movies, movies[{index}]) = subset"),
            "left_semi",
        )
    return candidates


def _count_support(candidates: DataFrame, likes: RatingSet) -> DataFrame:
    """Count each candidate's support in the user shards that contain its first movie, then sum across shards."""
    itemsets, n_itemsets = materialize_with_metrics(
        candidates.selectExpr("movies", "movies[0] AS movie_id"), "count(*)"
    )
    n_shards = TaskLimits.of(candidates.sparkSession).tasks(likes.shape.cells)
    shards = Shards.by_hash(
        likes.frame.select("user_id", "movie_id"), "user_id", n_shards, saved=True
    )
    side = RoutedSide(
        itemsets, lambda shard_rows: shard_rows.select("tile", "movie_id")
    )
    shard_counts = map_shards_with_side(
        shards,
        side,
        n_itemsets,
        _count_support_in_shard,
        "movies array<bigint>, n_users bigint",
    )
    return shard_counts.groupBy("movies").agg(F.sum("n_users").alias("n_users"))


def _count_support_in_shard(
    likes: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    movie_ids, movie_idx = np.unique(likes["movie_id"].to_numpy(), return_inverse=True)
    word_idx, bit_idx = np.divmod(
        np.unique(likes["user_id"].to_numpy(), return_inverse=True)[1], 64
    )
    # The extra last row is an all-zero sentinel for movies with no likes in this shard.
    bitmaps = np.zeros((len(movie_ids) + 1, word_idx.max() + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps, (movie_idx, word_idx), np.uint64(1) << bit_idx.astype(np.uint64)
    )
    step = ceil(_WORDS_PER_CHUNK / bitmaps.shape[1])
    for itemsets in (
        batch["movies"][start : start + step]
        for batch in batches
        for start in range(0, len(batch), step)
    ):
        item_idx = lookup_positions(movie_ids, itemsets.flatten().to_numpy()).reshape(
            len(itemsets), -1
        )
        counts = np.bitwise_count(np.bitwise_and.reduce(bitmaps[item_idx.T])).sum(
            axis=1, dtype=np.int64
        )
        yield pa.record_batch(
            {"movies": itemsets.cast(pa.list_(pa.int64())), "n_users": counts}
        ).filter(counts > 0)
