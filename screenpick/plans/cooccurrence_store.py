"""The stored co-occurrence model, updated incrementally."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from screenpick.matrix.blocks import Matrix
from screenpick.operators.collaborative import recommend_from_model
from screenpick.operators.cooccurrence import (
    compute_cooccurrence_deltas,
    build_cooccurrence_matrix,
    to_cooccurrence_table,
)
from screenpick.operators.ranking import exclude_seen
from screenpick.operators.ratings import RatingSet, rated_pairs
from screenpick.settings import DEFAULT_TOP_K
from screenpick.sources.stored import StoredTable

_MOVIE_PAIR_KEYS = ["movie_a", "movie_b"]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_MOVIE_PAIR_KEYS).agg(F.sum("n_users").alias("n_users"))


class CooccurrenceStore:
    """Stores user-movie pairs in ``<folder>/pairs`` and common rater counts for ``movie_a <= movie_b`` in ``counts``.

    New pairs are committed before their counts, under the same version. If a run is interrupted,
    the next refresh picks up the unprocessed pairs without double counting.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.pairs = StoredTable(
            spark, f"{folder}/pairs", "user_id bigint, movie_id bigint", by_user=True
        )
        self.counts = StoredTable(
            spark,
            f"{folder}/counts",
            "movie_a bigint, movie_b bigint, n_users bigint",
            _sum_counts,
        )

    def refresh(self, rating_log: DataFrame, version: int | None = None) -> int:
        """Update the counts with new user-movie pairs from a raw rating log and return the new model version."""
        existing_pairs = self.pairs.read(only=rating_log.select("user_id"))
        write = self.pairs.add if self.pairs.versions() else self.pairs.replace
        version = write(exclude_seen(rated_pairs(rating_log), existing_pairs), version)
        self._catch_up()
        return version

    def _catch_up(self) -> None:
        counts_version = max(self.counts.versions(), default=-1)
        pending_versions = [
            version for version in self.pairs.versions() if version > counts_version
        ]
        if not pending_versions:
            return
        new_pairs = self.pairs.added(*pending_versions)
        if counts_version < 0:
            counts = to_cooccurrence_table(
                build_cooccurrence_matrix(RatingSet.saved(new_pairs))
            )
            self.counts.replace(
                counts.where("movie_a <= movie_b"), pending_versions[-1]
            )
        else:
            old_pairs = self.pairs.read(
                counts_version, only=new_pairs.select("user_id")
            )
            histories = new_pairs.withColumn("is_new", lit(True)).union(
                old_pairs.withColumn("is_new", lit(False))
            )
            self.counts.add(
                compute_cooccurrence_deltas(RatingSet.saved(histories)),
                pending_versions[-1],
            )

    def copy_without(self, users: DataFrame, target: Self) -> None:
        """Copy to an empty store, excluding ``users``. Only their co-occurrences are recomputed and subtracted."""
        counts_version = max(self.counts.versions(), default=-1)
        if counts_version >= 0:
            self.pairs.copy_without(users, target.pairs, counts_version)
            removed = to_cooccurrence_table(
                build_cooccurrence_matrix(
                    RatingSet.of(self.pairs.read(counts_version, only=users))
                )
            )
            deltas = removed.where("movie_a <= movie_b").selectExpr(
                *_MOVIE_PAIR_KEYS, "-n_users"
            )
            target.counts.replace(
                _sum_counts(self.counts.read().union(deltas)).where("n_users > 0"),
                counts_version,
            )
        if pending_versions := [
            version for version in self.pairs.versions() if version > counts_version
        ]:
            target.pairs.add(
                self.pairs.added(*pending_versions).join(users, "user_id", "left_anti"),
                pending_versions[-1],
            )

    def changes_since(self, version: int) -> DataFrame:
        """Return ``(movie_a, movie_b, n_before, n_after)`` for counts changed since ``version``, in both directions."""
        deltas = self.counts.added(*(v for v in self.counts.versions() if v > version))
        combined = (
            self.counts.read(version)
            .selectExpr("*", "n_users AS before")
            .union(deltas.selectExpr("*", "0"))
        )
        totals = combined.groupBy(_MOVIE_PAIR_KEYS).agg(
            F.sum("before").alias("n_before"), F.sum("n_users").alias("n_after")
        )
        return _symmetrize_counts(totals.where("n_after > n_before"))

    def table(self, version: int | None = None) -> DataFrame:
        """Return the symmetric co-occurrence counts as ``(movie_a, movie_b, n_users)``."""
        return _symmetrize_counts(self.counts.read(version))

    def matrix(self, version: int | None = None) -> Matrix:
        """Return the model as a matrix for scoring, with each movie's counts co-located."""
        return Matrix.from_cells(
            self.table(version).repartition("movie_a").sortWithinPartitions("movie_a")
        )

    def recommend(self, histories: RatingSet, k: int = DEFAULT_TOP_K) -> DataFrame:
        """Generate recommendations for ``histories``, which need not be part of the training data."""
        return recommend_from_model(histories, self.matrix(), k)


def _symmetrize_counts(counts: DataFrame) -> DataFrame:
    exploded = counts.withColumn(
        "swap", expr("explode(if(movie_a = movie_b, array(false), array(false, true)))")
    )
    swap_exprs = {
        "movie_a": expr("if(swap, movie_b, movie_a)"),
        "movie_b": expr("if(swap, movie_a, movie_b)"),
    }
    return exploded.withColumns(swap_exprs).drop("swap")
