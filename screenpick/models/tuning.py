"""Grid search over the hybrid recommender's settings, evaluated on held-out ratings."""

from collections.abc import Sequence
from dataclasses import asdict
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, get, lit, sort_array, struct

from screenpick.functions.genres import frozen_idf
from screenpick.functions.numbers import round_half_up
from screenpick.functions.ratings import is_like, polarity
from screenpick.matrix.blocks import Matrix
from screenpick.matrix.signals import Signal
from screenpick.operators.content import GENRE_ID_EXPR
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.operators.evaluation import evaluate_recommendations
from screenpick.operators.hybrid import rank_blended_candidates
from screenpick.operators.profiles import build_weighted_vectors
from screenpick.operators.ratings import RatingSet
from screenpick.operators.scope import served
from screenpick.settings import DEFAULT_TOP_K, SIMILARITY_DECIMALS, Settings
from screenpick.sources.scratch import materialize

# Min-max scaling cancels the content offset, so only the product blend is tried with multiple offsets.
_BLENDS = ((101.0, "product"), (11.0, "product"), (1.0, "product"), (101.0, "scaled"))
DEFAULT_GRID = tuple(
    Settings(*profile, *blend)
    for *profile, blend in product((2.5, 3.5), (False, True), _BLENDS)
)


def tune_hybrid_settings(
    split: RatingSet,
    movies: DataFrame,
    grid: Sequence[Settings] = DEFAULT_GRID,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Evaluate each grid entry on held-out likes and return one row per entry; ``rank`` 1 has the best recall.

    The whole grid shares one co-occurrence model and its scoring passes. Ties are broken by grid order.
    The result is empty if there are no held-out likes.
    """
    training = split.where("NOT held_out")
    relevant = split.frame.where(col("held_out") & is_like())
    histories = served(training, relevant)
    profile_configs = dict.fromkeys(
        (settings.like_threshold, settings.frozen_weights) for settings in grid
    )
    fit_names = {config: f"fit_{i}" for i, config in enumerate(profile_configs)}
    blends = [
        (settings, fit_names[settings.like_threshold, settings.frozen_weights])
        for settings in grid
    ]
    signal = _build_genre_fit_signal(histories.frame, movies, fit_names)
    recommendations = rank_blended_candidates(
        histories, build_cooccurrence_matrix(training), signal, blends, k
    )
    metrics = evaluate_recommendations(recommendations, len(grid), relevant).where(
        "n_users > 0"
    )

    # The grid is small and fixed, so sort it as an array within a single row.
    sort_key = struct(-round_half_up("recall", SIMILARITY_DECIMALS), *metrics.columns)
    ranked = metrics.agg(sort_array(collect_list(sort_key)).alias("grid")).selectExpr(
        "posexplode(grid)"
    )
    settings_cols = (
        get(lit([asdict(settings)[name] for settings in grid]), "col.rule").alias(name)
        for name in asdict(grid[0])
    )
    return ranked.select(
        *settings_cols,
        *(f"col.{name}" for name in metrics.columns[1:]),
        expr("pos + 1 AS rank"),
    )


def _build_genre_fit_signal(
    ratings: DataFrame, movies: DataFrame, fit_names: dict[tuple[float, bool], str]
) -> Signal:
    """Build a signal with one named genre fit score per ``(like_threshold, frozen_weights)`` key of ``fit_names``."""
    vectors = build_weighted_vectors(movies).withColumn(
        "frozen_idf", frozen_idf("genre")
    )
    affinities = (
        F.sum(
            polarity(threshold) * col("weight") * col("frozen_idf" if frozen else "idf")
        ).alias(name)
        for (threshold, frozen), name in fit_names.items()
    )
    profiles = (
        ratings.join(vectors, "movie_id")
        .groupBy("user_id", expr(GENRE_ID_EXPR))
        .agg(*affinities)
    )
    return Signal(
        materialize(profiles),
        Matrix.from_cells(vectors.selectExpr(GENRE_ID_EXPR, "movie_id", "weight")),
    )
