"""Movie genre vectors, genre IDF weights and user genre profiles.

``movies`` is always a catalogue with one row per movie and ``genres`` as an array of tokens.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, map_from_arrays, sqrt

from screenpick.functions.genres import GENRE_RARITY, frozen_idf, vocabulary
from screenpick.functions.numbers import round_half_up
from screenpick.functions.ratings import LIKE_THRESHOLD
from screenpick.functions.times import utc_year
from screenpick.operators.ratings import with_polarity
from screenpick.settings import SCORE_DECIMALS
from screenpick.sources.scratch import materialize

# Catalogue size assumed by the fixed_idf formula.
FIXED_CATALOGUE_SIZE = 40_000

# A profile with a smaller L2 norm is treated as a zero vector and cannot be normalized.
MIN_PROFILE_NORM = 1e-6


def explode_genres(movies: DataFrame) -> DataFrame:
    """Return one row per movie and genre token, including duplicates."""
    return movies.selectExpr("movie_id", "explode(genres) AS genre")


def build_movie_vectors(movies: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return ``(movie_id, genre, weight)``, weighting each distinct token by 1/sqrt(token count including duplicates).

    With ``keep_empty``, a movie without tokens gets one row with a null genre and zero weight, so that
    it remains a candidate and its raters are not dropped.
    """
    explode_fn = "explode_outer" if keep_empty else "explode"
    return movies.selectExpr(
        "movie_id",
        f"{explode_fn}(array_distinct(genres)) AS genre",
        "coalesce(try_divide(1, sqrt(size(genres))), 0) AS weight",
    )


def compute_genre_idf(movies: DataFrame) -> DataFrame:
    """Compute each genre's occurrence count (``df``) and two variants of its inverse document frequency.

    ``idf`` is ln(movies / df). ``fixed_idf`` is ln(floor(40000 / df)), or negative infinity if df exceeds 40,000.
    """
    counts = explode_genres(movies).groupBy("genre").agg(expr("count(*) AS df"))
    return counts.select(
        "*",
        log(movies.selectExpr("count(*)").scalar() / col("df")).alias("idf"),
        expr(
            f"coalesce(ln({FIXED_CATALOGUE_SIZE} div df), double('-inf')) AS fixed_idf"
        ),
    )


def with_idf(df: DataFrame, movies: DataFrame, frozen: bool = False) -> DataFrame:
    """Add the ``idf`` of each row's ``genre``, computed from the catalogue or read from the frozen table."""
    if frozen:
        return df.withColumn("idf", frozen_idf("genre"))
    return df.join(compute_genre_idf(movies), "genre", "left").selectExpr(
        *df.columns, "coalesce(idf, 0) AS idf"
    )


def build_weighted_vectors(movies: DataFrame, frozen: bool = False) -> DataFrame:
    """Build every movie's vector with ``idf``, materialized so that joins get an accurate size estimate."""
    return materialize(
        with_idf(build_movie_vectors(movies, keep_empty=True), movies, frozen)
    )


def weight_profiles(
    profiles: DataFrame, movies: DataFrame, frozen: bool = False
) -> DataFrame:
    """Multiply each affinity by its genre's IDF to give rare genres more weight."""
    return (
        with_idf(profiles, movies, frozen)
        .withColumn("affinity", expr("affinity * idf"))
        .drop("idf")
    )


def join_rated_movie_vectors(
    ratings: DataFrame, vectors: DataFrame, threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Join ratings and their polarity to the movies' genre weights, dropping movies without a vector."""
    return with_polarity(ratings, threshold).join(vectors, "movie_id")


def build_user_profiles(
    ratings: DataFrame,
    vectors: DataFrame,
    threshold: float = LIKE_THRESHOLD,
    per: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Return ``(user_id, genre, n_movies, affinity)``, where affinity is total liked weight minus total disliked weight."""
    return (
        join_rated_movie_vectors(ratings, vectors, threshold)
        .groupBy(*per, "genre")
        .agg(expr("count(*) AS n_movies"), expr("sum(polarity * weight) AS affinity"))
    )


def normalize_profiles(
    profiles: DataFrame, per: Sequence[str] = ("user_id",)
) -> DataFrame:
    """L2-normalize each profile's ``affinity``, dropping profiles with a near-zero norm."""
    norm = sqrt(F.sum(expr("affinity * affinity")).over(Window.partitionBy(*per)))
    return (
        profiles.withColumn("length", norm)
        .where(col("length") >= MIN_PROFILE_NORM)
        .withColumn("affinity", expr("affinity / length"))
        .drop("length")
    )


def build_profile_vectors(profiles: DataFrame) -> DataFrame:
    """Return one row per user, with a ``profile`` that maps every vocabulary genre to affinity times frozen IDF."""
    value_exprs = (
        f"sum(if(genre = '{genre}', affinity, 0)) * ln({rarity})"
        for genre, rarity in GENRE_RARITY.items()
    )
    profile = map_from_arrays(vocabulary(), expr(f"array({', '.join(value_exprs)})"))
    return (
        profiles.repartition("user_id").groupBy("user_id").agg(profile.alias("profile"))
    )


def compute_taste_drift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each user's profiles for consecutive UTC years."""
    year_keys = ["user_id", "rating_year"]
    # Repartition by user once; the two aggregations and three windows below reuse that partitioning.
    dated_ratings = (
        ratings.where("ts IS NOT NULL")
        .withColumn("rating_year", utc_year("ts"))
        .repartition("user_id")
    )
    profiles = normalize_profiles(
        build_user_profiles(dated_ratings, build_movie_vectors(movies), per=year_keys),
        year_keys,
    )
    prior_year_window = Window.orderBy("rating_year").rangeBetween(-1, -1)
    return (
        profiles.withColumn(
            "before",
            F.sum("affinity").over(prior_year_window.partitionBy("user_id", "genre")),
        )
        .groupBy(year_keys)
        .agg(expr("coalesce(sum(affinity * before), 0) AS cosine"))
        .withColumn(
            "follows", count("*").over(prior_year_window.partitionBy("user_id")) > 0
        )
        .where("follows")
        .select(*year_keys, round_half_up("cosine", SCORE_DECIMALS).alias("similarity"))
    )
