"""Movie co-occurrence counts: the number of users who rated both movies of a pair."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lead

from screenpick.matrix.blocks import Matrix
from screenpick.matrix.pairs import COUNT, pair_sums
from screenpick.operators.ranking import top_k
from screenpick.operators.ratings import RatingSet
from screenpick.operators.scope import Ids, get_max_id_count, restrict_scope
from screenpick.settings import DEFAULT_TOP_K

# Group by user, so that movies are paired within each user's ratings.
MEMBERSHIP_EXPRS = ("user_id AS group", "movie_id AS id")


def count_raters(ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, n_raters)``. Expects ratings deduplicated by user and movie."""
    return ratings.groupBy("movie_id").agg(expr("count(*) AS n_raters"))


def build_cooccurrence_matrix(ratings: RatingSet, candidates: Ids = None) -> Matrix:
    """Count the common raters of every rated movie (rows) and every rated candidate (columns)."""
    if candidates is None:
        return pair_sums(ratings.frame.selectExpr(*MEMBERSHIP_EXPRS), ratings.shape)
    row_members = ratings.frame.selectExpr(
        *MEMBERSHIP_EXPRS, "true AS as_row", "false AS as_col"
    )
    candidate_ratings = restrict_scope(ratings.frame, movies=candidates)
    matrix = pair_sums(
        row_members.union(
            candidate_ratings.selectExpr(*MEMBERSHIP_EXPRS, "false", "true")
        ),
        ratings.shape,
    )
    return replace(
        matrix,
        shape=matrix.shape._replace(
            cols=min(get_max_id_count(candidates), ratings.shape.cols)
        ),
    )


def to_cooccurrence_table(matrix: Matrix) -> DataFrame:
    """Return ``(movie_a, movie_b, n_users)`` in both directions; self-pairs hold the movie's rater count."""
    return matrix.to_cells("movie_a", "movie_b", "n").selectExpr(
        "movie_a", "movie_b", "bigint(n) AS n_users"
    )


def compute_cooccurrence_deltas(histories: RatingSet) -> DataFrame:
    """Return the count increments from ratings flagged ``is_new``, as ``(movie_a <= movie_b, n_users)``.

    ``histories`` must hold the full history of every user with a new rating. Only pairs involving a new rating
    are generated, so the cost scales with the new ratings rather than quadratically with history length.
    """
    members = histories.frame.selectExpr(
        *MEMBERSHIP_EXPRS, "is_new AS as_row", "NOT is_new AS is_old"
    )
    cells = pair_sums(members, histories.shape, [COUNT, (None, "is_old")]).to_cells(
        "new", "other", "n_all", "n_old"
    )
    # A pair of newly rated movies appears in both directions, so count it only from the lower id.
    deltas = cells.selectExpr(
        "least(new, other) AS movie_a",
        "greatest(new, other) AS movie_b",
        "bigint(if(new <= other, n_all, n_old)) AS n",
    )
    return (
        deltas.where("n > 0")
        .groupBy("movie_a", "movie_b")
        .agg(F.sum("n").alias("n_users"))
    )


def compute_movie_transitions(ratings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` movies most often rated directly after each movie, using current ratings with a timestamp."""
    next_movie_id = lead("movie_id").over(
        Window.partitionBy("user_id").orderBy("ts", "movie_id")
    )
    counts = (
        ratings.where("ts IS NOT NULL")
        .withColumn("next_id", next_movie_id)
        .where("next_id IS NOT NULL")
        .groupBy("movie_id", "next_id")
        .agg(count("*").alias("n_users"))
        .withColumn(
            "share",
            col("n_users") / F.sum("n_users").over(Window.partitionBy("movie_id")),
        )
    )
    return top_k(counts, ["movie_id"], [desc("n_users"), "next_id"], k)
