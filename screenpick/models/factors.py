"""Rating prediction and top-k recommendation using latent factors."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit

from screenpick.functions.ratings import MAX_RATING, MIN_RATING
from screenpick.matrix.blocks import Matrix
from screenpick.matrix.narrowing import NormPruning
from screenpick.matrix.scoring import Ranking, rank_candidates
from screenpick.matrix.signals import Signal
from screenpick.matrix.tiling import MatrixSize
from screenpick.models.als import ImplicitLoss, RatingLoss, fit_factors
from screenpick.operators.ranking import to_recommendations
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.settings import SIMILARITY_DECIMALS


def predict_ratings(training: RatingSet, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` to user-movie pairs. Users and movies absent from training are treated as average."""
    loss = RatingLoss()
    mean = training.frame.selectExpr(
        f"coalesce(avg(rating), {(MIN_RATING + MAX_RATING) / 2})"
    ).first()[0]
    centred = replace(
        training, frame=training.frame.withColumn("rating", col("rating") - mean)
    )
    factors = fit_factors(centred, loss)
    dot_product = " + ".join(
        f"user_factors[{i}] * movie_factors[{i}]" for i in range(1, loss.width)
    )
    estimate = mean + expr(
        f"coalesce(user_factors[0], 0) + coalesce(movie_factors[0], 0) + coalesce({dot_product}, 0)"
    )
    prediction = least(greatest(estimate, lit(MIN_RATING)), lit(MAX_RATING))
    return (
        pairs.join(factors.movies, "movie_id", "left")
        .join(factors.users, "user_id", "left")
        .select(*pairs.columns, prediction.alias("prediction"))
    )


def recommend_by_factors(training: RatingSet, k: int) -> DataFrame:
    """Recommend the top ``k`` movies per user, ranked by the dot product of implicit-feedback ALS factors."""
    loss, shape = ImplicitLoss(), training.shape
    factors = fit_factors(training, loss)
    cells = factors.movies.selectExpr("movie_id", "posexplode(movie_factors)").select(
        "pos", "movie_id", "col"
    )
    model = Matrix.from_cells(cells, MatrixSize.dense(loss.width, shape.cols))
    signals = [
        Signal(
            factors.users.selectExpr(
                "user_id", "posexplode(user_factors) AS (place, taste)"
            ),
            model,
        ),
        Signal(training.frame.select(PAIR_KEYS), marks=True),
    ]
    size = shape._replace(cells=shape.cells + shape.rows * loss.width)
    # Round away floating-point noise so that movies with the same raters tie and rankings are reproducible.
    rules = [lambda scores: {"score": scores["taste"].round(SIMILARITY_DECIMALS)}]
    return to_recommendations(
        rank_candidates(signals, Ranking(rules, k), size, NormPruning)
    )
