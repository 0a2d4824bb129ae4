"""Re-ranking of scored movies for genre diversity, using maximal marginal relevance (MMR)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    nth_value,
    struct,
    when,
)

from screenpick.functions.numbers import round_half_up, min_max_scale
from screenpick.operators.ratings import PAIR_KEYS
from screenpick.settings import DEFAULT_TOP_K, SIMILARITY_DECIMALS


def diversify(
    scores: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    diversity_weight: float = 0.3,
) -> DataFrame:
    """Greedily select up to ``k`` movies per user, trading off relevance against genre overlap.

    Relevance is the score, min-max scaled per user. Overlap is the maximum Jaccard similarity between a movie's
    genres and those of any selected movie. ``diversity_weight`` weights the overlap and must be below 1.
    Each iteration is one window aggregation over the user's movies, and all iterations share one shuffle.
    """
    mmr_score = round_half_up(
        (1 - diversity_weight) * col("relevance") - diversity_weight * col("overlap"),
        SIMILARITY_DECIMALS,
    )
    sort_key = when(isnull("rank"), struct(-mmr_score, "movie_id", "genres"))
    best_candidate = F.min(sort_key).over(Window.partitionBy("user_id"))
    n_shared_sql = "size(array_intersect(genres, pick.genres))"
    overlap = expr(
        f"greatest(overlap, try_divide({n_shared_sql}, size(genres) + size(pick.genres) - {n_shared_sql}))"
    )
    candidates = _prune_candidates(scores, movies, k, diversity_weight).selectExpr(
        "*", "0D AS overlap", "int(NULL) AS rank"
    )
    for position in range(1, k + 1):
        rank = expr(f"if(movie_id = pick.movie_id, {position}, rank)")
        candidates = candidates.withColumn("pick", best_candidate).withColumns(
            {"overlap": overlap, "rank": rank}
        )
    return candidates.where("rank IS NOT NULL").select(*PAIR_KEYS, "score", "rank")


def _prune_candidates(
    scores: DataFrame, movies: DataFrame, k: int, diversity_weight: float
) -> DataFrame:
    """Drop candidates that can never be selected: ``k`` with the same genres outscore them beyond rounding tolerance."""
    user_window = Window.partitionBy("user_id")
    genre_window = Window.partitionBy("user_id", "genres").orderBy(desc("relevance"))
    tolerance = 2 * 10.0**-SIMILARITY_DECIMALS / (1 - diversity_weight)
    genre_sets = movies.selectExpr(
        "movie_id", "sort_array(array_distinct(genres)) AS genres"
    )
    return (
        scores.groupBy(PAIR_KEYS)
        .agg(F.max("score").alias("score"))
        .join(genre_sets, "movie_id", "left")
        .withColumn("genres", coalesce("genres", array()))
        .withColumn(
            "relevance",
            min_max_scale(
                "score",
                F.min("score").over(user_window),
                F.max("score").over(user_window),
            ),
        )
        .withColumn("kth_best", nth_value("relevance", k).over(genre_window))
        .where(col("relevance") >= coalesce(col("kth_best") - tolerance, lit(0.0)))
    )
