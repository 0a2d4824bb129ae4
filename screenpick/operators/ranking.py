"""Score ranking and filtering of movies that a user has already rated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, row_number

from screenpick.functions.numbers import round_half_up
from screenpick.operators.joins import hint_shuffle_join
from screenpick.operators.ratings import PAIR_KEYS
from screenpick.settings import SCORE_DECIMALS


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | None,
) -> DataFrame:
    """Add a 1-based ``rank`` within each group, and keep the top ``k`` rows if ``k`` is given.

    Spark applies the limit before and after the shuffle, so a large group is never sent to one task in full.
    """
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked if k is None else ranked.where(f"rank <= {k}")


def rank_recommendations(scores: DataFrame, k: int | None = None) -> DataFrame:
    """Rank each user's movies by score rounded to six decimals, breaking ties by movie id."""
    return top_k(
        scores,
        ["user_id"],
        [round_half_up("score", SCORE_DECIMALS).desc(), "movie_id"],
        k,
    )


def to_recommendations(ranked: DataFrame) -> DataFrame:
    """Rename ``row`` and ``col`` of ranked candidates to ``user_id`` and ``movie_id``, and drop ``rule``."""
    return ranked.drop("rule").withColumnsRenamed({"row": "user_id", "col": "movie_id"})


def exclude_seen(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Drop scores for movies that the user has already rated, whether liked or not."""
    return scores.join(
        hint_shuffle_join(ratings.select(PAIR_KEYS)), PAIR_KEYS, "left_anti"
    )


def find_unmatched_pairs(scores: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the user-movie pairs that occur exactly once across scores and ratings, with their value and ``origin``."""
    combined = scores.selectExpr(*PAIR_KEYS, "score", "false AS rated").union(
        ratings.selectExpr(*PAIR_KEYS, "rating", "true")
    )
    return (
        combined.groupBy(PAIR_KEYS)
        .agg(
            count("*").alias("n_rows"),
            F.max("score").alias("score"),
            F.max("rated").alias("rated"),
        )
        .where("n_rows = 1")
        .selectExpr(*PAIR_KEYS, "score", "if(rated, 'rating', 'score') AS origin")
    )


def diff_recommendations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the recommendations whose rank differs between ``old`` and ``new``, labelled added, dropped or moved."""
    outcome = "CASE WHEN old_rank IS NULL THEN 'added' WHEN new_rank IS NULL THEN 'dropped' ELSE 'moved' END"
    joined = old.selectExpr(*PAIR_KEYS, "rank AS old_rank").join(
        new.selectExpr(*PAIR_KEYS, "rank AS new_rank"), PAIR_KEYS, "full"
    )
    return joined.where("NOT old_rank <=> new_rank").withColumn(
        "outcome", expr(outcome)
    )
