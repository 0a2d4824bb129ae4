"""Rating activity metrics, updated incrementally from a stream of raw ratings."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, isnotnull, isnull, lit

from screenpick.functions.ratings import is_like, unpack_rating, recency_key
from screenpick.functions.times import utc_week_start
from screenpick.operators.ranking import top_k
from screenpick.operators.ratings import PAIR_KEYS, current_ratings, get_valid_ratings
from screenpick.operators.sessions import (
    SESSION_SCHEMA,
    merge_sessions,
    sessionize_ratings,
)
from screenpick.plans.cooccurrence_store import CooccurrenceStore
from screenpick.plans.rating_store import get_current_ratings_table
from screenpick.settings import DEFAULT_TOP_K
from screenpick.sources.stored import StoredTable
from screenpick.streaming.job import StreamJob


class MovieStats(StreamJob):
    """Tracks rater count, like count and mean rating per movie. A newer rating retracts the user's previous one."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = get_current_ratings_table(spark, f"{folder}/ratings")
        self.figures = StoredTable(
            spark,
            f"{folder}/figures",
            "movie_id bigint, n_raters bigint, n_likes bigint, stars double",
        )
        self.tidied += [self.ratings, self.figures]

    def apply(self, batch: DataFrame, version: int) -> None:
        self.ratings.add(current_ratings(batch), version)
        incoming = self.ratings.added(version)
        previous = self.ratings.read(
            version - 1, only=incoming.select(PAIR_KEYS)
        ).select(*PAIR_KEYS, recency_key().alias("old"))
        upserts = incoming.join(previous, PAIR_KEYS, "left").where(
            isnull("old") | (recency_key() > col("old"))
        )
        rating_deltas = (
            upserts.withColumn("old_rating", unpack_rating("old"))
            .selectExpr(
                "movie_id", "stack(2, 1, rating, -1, old_rating) AS (sign, rating)"
            )
            .where("rating IS NOT NULL")
        )
        self.figures.replace(
            _apply_rating_deltas(self.figures.read(version - 1), rating_deltas), version
        )

    def copy_tables(self, users: DataFrame, target: Self) -> None:
        self.ratings.copy_without(users, target.ratings)
        retractions = self.ratings.read(only=users).withColumn("sign", lit(-1))
        target.figures.replace(
            _apply_rating_deltas(self.figures.read(), retractions),
            max(self.figures.versions(), default=0),
        )

    def result(self) -> DataFrame:
        return self.figures.read().selectExpr(
            "movie_id", "n_raters", "n_likes", "stars / n_raters AS mean_rating"
        )


def _apply_rating_deltas(stats: DataFrame, rating_deltas: DataFrame) -> DataFrame:
    """Update the movie statistics by adding (``sign`` = 1) or retracting (``sign`` = -1) ratings."""
    stat_deltas = rating_deltas.select(
        "movie_id", "sign", col("sign") * is_like().cast("int"), expr("sign * rating")
    )
    totals = (F.sum(name).alias(name) for name in stats.columns[1:])
    return (
        stats.union(stat_deltas).groupBy("movie_id").agg(*totals).where("n_raters > 0")
    )


class CooccurrenceCounts(StreamJob):
    """Counts the users who rated both movies in each pair, with ``movie_a <= movie_b``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.model = CooccurrenceStore(spark, folder)
        self.tidied += [self.model.pairs, self.model.counts]

    def apply(self, batch: DataFrame, version: int) -> None:
        self.model.refresh(batch, version)

    def copy_tables(self, users: DataFrame, target: Self) -> None:
        self.model.copy_without(users, target.model)

    def result(self) -> DataFrame:
        return self.model.counts.read()


class TrendingMovies(StreamJob):
    """Tracks the ``k`` movies liked by the most users in each UTC week. Late rows update their event-time week."""

    stateful = True

    def __init__(self, spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K):
        super().__init__(spark, folder)
        self.k = k
        self.charts = StoredTable(
            spark,
            f"{folder}/charts",
            "week_start date, movie_id bigint, n_users bigint, rank int",
        )
        self.tidied += [self.charts]

    def prepare(self, stream: DataFrame) -> DataFrame:
        likes = get_valid_ratings(stream).where(is_like() & isnotnull("ts"))
        distinct_likes = likes.select(
            utc_week_start("ts").alias("week_start"), *PAIR_KEYS
        ).dropDuplicates()
        return distinct_likes.groupBy("week_start", "movie_id").agg(
            count("*").alias("n_users")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        # Counts never decrease, so only movies in the previous top k or in this batch can be in the new top k.
        candidates = self.charts.read(version - 1).drop("rank").unionByName(batch)
        counts = candidates.groupBy("week_start", "movie_id").agg(
            F.max("n_users").alias("n_users")
        )
        self.charts.replace(
            top_k(counts, ["week_start"], [desc("n_users"), "movie_id"], self.k),
            version,
        )

    def result(self) -> DataFrame:
        return self.charts.read()


class RatingSessions(StreamJob):
    """Sessionizes each user's ratings. Redelivered rows are deduplicated, and a late row may merge two sessions.

    Without a watermark, Spark's session windows emit only in complete mode, which repeats every session in
    every batch. Instead, each batch's sessions are stored, and the table merges overlapping or adjacent ones.
    """

    stateful = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.sessions = StoredTable(
            spark, f"{folder}/sessions", SESSION_SCHEMA, merge_sessions, by_user=True
        )
        self.tidied += [self.sessions]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            get_valid_ratings(stream)
            .where("ts IS NOT NULL")
            .select(*PAIR_KEYS, "rating", "ts")
            .dropDuplicates()
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self.sessions.add(sessionize_ratings(batch), version)

    def result(self) -> DataFrame:
        return self.sessions.read()
