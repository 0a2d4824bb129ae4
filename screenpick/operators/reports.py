"""Data quality and summary reports on ratings, the catalogue and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    try_divide,
    when,
)

from screenpick.functions.genres import vocabulary
from screenpick.functions.numbers import round_half_up
from screenpick.functions.ratings import is_valid_rating
from screenpick.functions.times import utc_year
from screenpick.operators.cooccurrence import count_raters
from screenpick.operators.profiles import build_movie_vectors
from screenpick.operators.ranking import top_k
from screenpick.operators.ratings import PAIR_KEYS, get_valid_ratings
from screenpick.settings import DEFAULT_TOP_K, SIMILARITY_DECIMALS
from screenpick.sources.scratch import materialize

# Data quality checks as SQL aggregates. Their input has one row per movie in the catalogue or rating log.
_CHECKS = {
    "rating_rows": "sum(n_rows)",
    "invalid_rating": "sum(n_rows - n_valid)",
    "missing_time": "sum(n_rows - n_timed)",
    "unknown_movie": "sum(n_rows) FILTER (WHERE genres IS NULL)",
    "repeated_pair": "sum(n_repeated)",
    "conflicting_pair": "sum(n_conflicting)",
    "movie_rows": "count(genres)",
    "unrated_movie": "count_if(n_rows IS NULL)",
    "no_genres": "count_if(size(genres) = 0)",
    "repeated_genre": "count_if(size(array_distinct(genres)) < size(genres))",
    "unknown_genre": "count_if(size(unknown_genres) > 0)",
}


def audit_inputs(rating_log: DataFrame, movies: DataFrame) -> DataFrame:
    """Run the data quality checks in one pass over the rating log and return ``(check_name, n)``."""
    count_cols = ["n_rows", "n_valid", "n_timed"]
    pair_stats = (
        rating_log.withColumn("valid", when(is_valid_rating(), col("rating")))
        .groupBy(PAIR_KEYS)
        .agg(count("*"), count("valid"), count("ts"), F.min("valid") < F.max("valid"))
        .toDF(*PAIR_KEYS, *count_cols, "conflicting")
    )
    movie_stats = pair_stats.groupBy("movie_id").agg(
        expr("count_if(n_rows > 1) AS n_repeated"),
        expr("count_if(conflicting) AS n_conflicting"),
        *(F.sum(col_name).alias(col_name) for col_name in count_cols),
    )
    catalogue = movies.select(
        "movie_id",
        "genres",
        array_except("genres", vocabulary()).alias("unknown_genres"),
    )
    checks = (
        f"coalesce({agg_expr}, 0) AS {name}" for name, agg_expr in _CHECKS.items()
    )
    return (
        movie_stats.join(catalogue, "movie_id", "full")
        .selectExpr(*checks)
        .unpivot([], list(_CHECKS), "check_name", "n")
    )


def build_history_size_report(pairs: DataFrame) -> DataFrame:
    """Bucket users by history length in powers of two and report each bucket's share of co-occurrence pairs."""
    buckets = (
        pairs.groupBy("user_id")
        .agg(count("*").alias("n"))
        .groupBy(expr("shiftleft(1L, length(bin(n)) - 1) AS min_length"))
        .agg(count("*"), F.sum("n"), F.max("n"), expr("sum(n * n)"))
        .toDF("min_length", "n_users", "n_ratings", "max_length", "n_pairs")
    )
    # There are at most 63 buckets, so it is safe to collect them into one row with their total.
    report = buckets.selectExpr(
        "collect_list(struct(*)) AS buckets", "sum(n_pairs) AS total"
    )
    return report.selectExpr("inline(buckets)", "total").selectExpr(
        *buckets.columns, "n_pairs / total AS pair_share"
    )


def rank_movies_by_genre(
    ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
    prior_weight: int = 20,
) -> DataFrame:
    """Return each genre's top ``k`` movies by Bayesian average, weighting the global mean as ``prior_weight`` ratings."""
    by_movie = ratings.groupBy("movie_id")
    totals = materialize(
        by_movie.agg(count("*").alias("n_ratings"), F.sum("rating").alias("total"))
    )
    global_mean = totals.selectExpr("sum(total) / sum(n_ratings)").scalar()
    score = (col("total") + prior_weight * global_mean) / (
        col("n_ratings") + prior_weight
    )
    scored_movies = movies.join(
        totals.withColumn("score", score), "movie_id"
    ).selectExpr(
        "explode(array_distinct(genres)) AS genre",
        "movie_id",
        "title",
        "n_ratings",
        "score",
    )
    return top_k(
        scored_movies,
        ["genre"],
        [round_half_up("score", SIMILARITY_DECIMALS).desc(), "movie_id"],
        k,
    )


def estimate_genre_reach(
    rating_log: DataFrame, movies: DataFrame, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct raters per genre and UTC year. Null marks a subtotal over all genres or all years.

    Only one HyperLogLog sketch per movie and year is shuffled. With 14 bits, the relative error is under 1%.
    """
    sketches = (
        get_valid_ratings(rating_log)
        .where("ts IS NOT NULL")
        .groupBy("movie_id", utc_year("ts").alias("rating_year"))
        .agg(hll_sketch_agg("user_id", sketch_bits).alias("raters"))
    )
    return (
        sketches.join(build_movie_vectors(movies), "movie_id")
        .groupBy("genre", "rating_year")
        .agg(hll_union_agg("raters").alias("raters"))
        .cube("genre", "rating_year")
        .agg(hll_sketch_estimate(hll_union_agg("raters")).alias("n_users"))
    )


def compute_catalogue_exposure(
    recommendations: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Count recommendations and ratings per movie; ``amplification`` is recommendation share / rating share."""
    exposure = recommendations.groupBy("movie_id").agg(
        count("*").alias("n_lists"), avg("rank").alias("mean_rank")
    )
    movie_stats = materialize(
        count_raters(ratings)
        .join(exposure, "movie_id", "left")
        .join(movies.select("movie_id"), "movie_id", "full")
        .fillna(0, ["n_raters", "n_lists"])
    )
    recs_per_rating = movie_stats.selectExpr(
        "try_divide(sum(n_lists), sum(n_raters))"
    ).scalar()
    return movie_stats.withColumn(
        "amplification", try_divide("n_lists", col("n_raters") * recs_per_rating)
    )
