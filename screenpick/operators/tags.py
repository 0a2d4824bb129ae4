"""Movie feature vectors and content-based recommendations from free-text user tags."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    expr,
    log,
    sqrt,
    xxhash64,
)

from screenpick.functions.ratings import polarity
from screenpick.matrix.blocks import Matrix
from screenpick.matrix.product import rank_positive
from screenpick.matrix.signals import Signal
from screenpick.matrix.tiling import TaskLimits, MatrixSize
from screenpick.operators.joins import (
    is_broadcastable,
    hint_shuffle_join,
    prepare_skew_join_lookup,
)
from screenpick.operators.ranking import to_recommendations, top_k
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.settings import DEFAULT_TOP_K, SCORE_DECIMALS
from screenpick.sources.scratch import materialize


def count_tags(tags: DataFrame) -> DataFrame:
    """Return ``(movie_id, tag, n_users)`` after trimming spaces, lowercasing and dropping empty tags."""
    cleaned = tags.selectExpr("user_id", "movie_id", "lower(trim(tag)) AS tag").where(
        "tag != ''"
    )
    return cleaned.groupBy("movie_id", "tag").agg(
        count_distinct("user_id").alias("n_users")
    )


def _with_tag_idf(movie_tags: DataFrame) -> DataFrame:
    """Add ``idf`` = ln(tagged movies / movies with the tag) to a materialized table of distinct movie-tag pairs."""
    n_movies = movie_tags.selectExpr("count(DISTINCT movie_id)").scalar()
    tag_idf = (
        movie_tags.groupBy("tag")
        .count()
        .select("tag", log(n_movies / col("count")).alias("idf"))
    )
    # Tag length is unbounded, so broadcasting is unsafe at any row count. Materializing lets skewed keys be split.
    return movie_tags.join(hint_shuffle_join(materialize(tag_idf)), "tag")


def movie_tag_vectors(tags: DataFrame) -> DataFrame:
    """Build an L2-normalized TF-IDF tag vector per movie, using the user count as the term frequency."""
    tag_stats = materialize(_with_tag_idf(materialize(count_tags(tags))))
    # Tags per movie are unbounded, so compute the norm with an aggregation and a join instead of a window.
    norms = tag_stats.groupBy("movie_id").agg(
        expr("sqrt(sum(pow(n_users * idf, 2))) AS length")
    )
    return tag_stats.join(prepare_skew_join_lookup(norms), "movie_id").selectExpr(
        "movie_id",
        "tag",
        "n_users",
        "idf",
        "coalesce(try_divide(n_users * idf, length), 0) AS weight",
    )


def recommend_by_tags(
    tags: DataFrame,
    ratings: RatingSet,
    k: int = DEFAULT_TOP_K,
    tags_per_movie: int = 10,
) -> DataFrame:
    """Generate content-based recommendations using each movie's most frequent tags instead of genres.

    The tag-by-movie matrix has at most ``tags_per_movie`` entries per movie, so scoring uses a sparse product.
    """
    top_tags = top_k(
        count_tags(tags), ["movie_id"], [desc("n_users"), "tag"], tags_per_movie
    )
    weight = 1 / sqrt(count("*").over(Window.partitionBy("movie_id")))
    vectors = materialize(
        top_tags.select(
            "movie_id", xxhash64("tag").alias("tag"), weight.alias("weight")
        )
    )
    model_size = MatrixSize.of(vectors, "tag", "movie_id")
    model = Matrix.from_cells(
        _with_tag_idf(vectors).selectExpr("tag", "movie_id", "idf * weight"), model_size
    )
    signal_size = ratings.shape._replace(
        cells=ratings.shape.cells * (tags_per_movie + 1)
    )
    # A user's tags rarely repeat, so map-side aggregation saves little. Repartition by user first to bound task size.
    n_tasks = TaskLimits.of(tags.sparkSession).tasks(signal_size.cells)
    if is_broadcastable(vectors, model_size.cells):
        tagged_ratings = ratings.frame.repartition(n_tasks, "user_id").join(
            broadcast(vectors), "movie_id"
        )
    else:
        tagged_ratings = ratings.frame.join(
            hint_shuffle_join(vectors), "movie_id"
        ).repartition(n_tasks, "user_id")
    profiles = tagged_ratings.groupBy("user_id", "tag").agg(
        F.sum(polarity() * col("weight")).alias("fit")
    )
    signals = [
        Signal(profiles, model),
        Signal(ratings.frame.select(PAIR_KEYS), marks=True),
    ]
    return to_recommendations(
        rank_positive(
            signals,
            signal_size,
            k,
            decimals=SCORE_DECIMALS,
            least=0.5 * 10.0**-SCORE_DECIMALS,
        )
    )
