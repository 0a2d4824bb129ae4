"""Predict the probability of a like using logistic regression on content-based and collaborative features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, when

from screenpick.functions.ratings import is_like
from screenpick.matrix.scoring import score_marked
from screenpick.matrix.signals import Signal
from screenpick.operators.content import GenreModel
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.operators.profiles import with_idf
from screenpick.operators.ratings import PAIR_KEYS, RatingSet, with_polarity
from screenpick.settings import UNTIL_CONVERGED
from screenpick.sources.scratch import materialize

# Pseudo-count used to shrink user and movie mean ratings towards the global mean.
_PRIOR_RATINGS = 3

# ``own`` is 1 for a training rating and 0 for a held-out one. Features are leave-one-out: each subtracts
# a training rating's own contribution to avoid target leakage and match the features of unseen ratings.
_FEATURE_EXPRESSIONS = {
    "genre_fit": "(fit - own * polarity * self_fit) / sqrt(user_count - own + 1)",
    "cooccurrence": "log1p(shared)",
    "shared_level": "(shared_excess - own * (excess * (movie_count - 1) + user_excess)) / (shared + 1)",
    "user_level": f"(user_excess - excess) / (user_count - own + {_PRIOR_RATINGS})",
    "movie_level": f"(movie_excess - excess) / (movie_count - own + {_PRIOR_RATINGS})",
}


def build_like_features(split: RatingSet, movies: DataFrame, mean: float) -> DataFrame:
    """Return ``held_out``, ``liked`` and the features for every rating. Features use training ratings only."""
    centred_rating = when(col("held_out"), 0.0).otherwise(col("rating") - mean)
    ratings = split.frame.withColumns(
        {"own": F.expr("int(NOT held_out)"), "excess": centred_rating}
    )
    training = ratings.where("NOT held_out")
    genre_model = GenreModel.of(movies)
    cooccurrence = build_cooccurrence_matrix(split.where("NOT held_out"))
    signals = [
        genre_model.signal(genre_model.profiles(training)),
        Signal(
            training.selectExpr(*PAIR_KEYS, "1 AS shared", "excess AS shared_excess"),
            cooccurrence,
        ),
        Signal(ratings.select(PAIR_KEYS), marks=True),
    ]
    scores = score_marked(signals, split.shape).withColumnsRenamed(
        {"row": "user_id", "col": "movie_id"}
    )
    movie_totals = training.groupBy("movie_id").agg(count("*"), F.sum("excess"))
    self_similarity = (
        with_idf(genre_model.vectors, movies)
        .groupBy("movie_id")
        .agg(F.expr("sum(idf * weight * weight)"))
    )
    user_window = Window.partitionBy("user_id")
    return (
        with_polarity(ratings)
        .withColumns(
            {
                "user_count": F.sum("own").over(user_window),
                "user_excess": F.sum("excess").over(user_window),
            }
        )
        .join(scores, PAIR_KEYS, "left")
        .join(
            prepare_skew_join_lookup(
                movie_totals.toDF("movie_id", "movie_count", "movie_excess")
            ),
            "movie_id",
            "left",
        )
        .join(
            prepare_skew_join_lookup(self_similarity.toDF("movie_id", "self_fit")),
            "movie_id",
            "left",
        )
        .fillna(0)
        .withColumns(
            {
                "shared": F.expr("shared - own * (movie_count - 1 + user_count)"),
                "liked": is_like(),
            }
        )
        .selectExpr(
            *PAIR_KEYS,
            "held_out",
            "liked",
            *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items()),
        )
    )


def predict_likes(split: RatingSet, movies: DataFrame) -> DataFrame:
    """Fit on the training ratings and return ``(user_id, movie_id, liked, probability)`` for each held-out rating."""
    totals = split.frame.where("NOT held_out").agg(
        count("*"), count_if(is_like()), avg("rating")
    )
    n_ratings, n_likes, mean = totals.first()
    if n_likes in (0, n_ratings):
        base_rate = lit((n_likes + 1) / (n_ratings + 2)).alias("probability")
        return split.frame.where("held_out").select(
            *PAIR_KEYS, is_like().alias("liked"), base_rate
        )

    features = materialize(build_like_features(split, movies, mean))
    examples = features.where("NOT held_out").select(
        col("liked").cast("double").alias("label"),
        array_to_vector(array(*_FEATURE_EXPRESSIONS)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=UNTIL_CONVERGED, tol=1e-4).fit(
        examples
    )
    weighted = (
        col(name) * weight
        for name, weight in zip(
            _FEATURE_EXPRESSIONS, model.coefficients.tolist(), strict=True
        )
    )
    probability = 1 / (1 + exp(-sum(weighted, lit(model.intercept))))
    return features.where("held_out").select(
        *PAIR_KEYS, "liked", probability.alias("probability")
    )
