"""The collaborative filtering recommender.

A candidate's score is the sum, over the movies a user rated, of the rating times the number of
users who rated both that movie and the candidate. It is not normalised.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, posexplode

from screenpick.matrix.blocks import Matrix
from screenpick.matrix.product import positive_scores, rank_positive
from screenpick.matrix.pruning import PanelIndex, top_candidates
from screenpick.matrix.scoring import Ranking, explain_marked_scores
from screenpick.matrix.signals import Signal
from screenpick.matrix.tile import Scores
from screenpick.matrix.tiling import MatrixSize
from screenpick.operators.cooccurrence import build_cooccurrence_matrix, count_raters
from screenpick.operators.ranking import to_recommendations
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.operators.scope import FULL_SCOPE, Scope, served
from screenpick.settings import DEFAULT_TOP_K
from screenpick.sources.scratch import materialize


def build_collab_signal(
    histories: DataFrame, model: Matrix, *, hide_seen: bool = True
) -> Signal:
    """Build the ``collab`` signal, which multiplies ratings by a movie-by-movie model."""
    return Signal(
        histories.selectExpr(*PAIR_KEYS, "rating AS collab"), model, marks=hide_seen
    )


def build_popularity_signal(users: DataFrame, ratings: RatingSet) -> Signal:
    """Build the ``n_raters`` signal, which scores movies by rater count for all ``users`` (assumed distinct)."""
    counts = count_raters(ratings.frame).selectExpr("0", "movie_id", "n_raters")
    model = Matrix.from_cells(counts, MatrixSize.dense(1, ratings.shape.cols))
    return Signal(users.selectExpr("user_id", "0 AS feature", "1 AS n_raters"), model)


def collab_rule(scores: Scores) -> Scores:
    """Keep only positive scores: a candidate must share a rater with a movie the user rated."""
    return {"score": np.where(scores["collab"] > 0, scores["collab"], np.nan)}


def recommend_from_model(
    histories: RatingSet,
    model: Matrix,
    k: int | None = DEFAULT_TOP_K,
    quality: float = 1.0,
    index: PanelIndex | None = None,
) -> DataFrame:
    """Return ``(user_id, movie_id, score, rank)`` for each user's top unrated movies under a co-occurrence model.

    Results are exact at ``quality`` 1. Below that, scores may omit small terms, but the score at each rank
    is still at least that fraction of the best possible. With ``k=None`` all candidates are ranked.
    Pass a prebuilt ``index`` of the model to avoid rebuilding it.
    """
    signals = [build_collab_signal(histories.frame, model)]
    if k is None:
        return to_recommendations(rank_positive(signals, histories.shape, None))
    return to_recommendations(
        top_candidates(
            signals, Ranking([collab_rule], k), histories.shape, quality, index
        )
    )


def recommend_from_sparse_model(
    histories: RatingSet, model: Matrix, k: int, decimals: int
) -> DataFrame:
    """Return each user's top ``k`` unrated movies under a model sparse enough to sum all terms without pruning."""
    return to_recommendations(
        rank_positive(
            [build_collab_signal(histories.frame, model)],
            histories.shape,
            k,
            decimals=decimals,
        )
    )


def compute_collaborative_scores(histories: RatingSet, model: Matrix) -> DataFrame:
    """Return all positive scores, including those of movies the user has already rated."""
    return to_recommendations(
        positive_scores(
            [build_collab_signal(histories.frame, model, hide_seen=False)],
            histories.shape,
        )
    )


def recommend_collaborative(
    ratings: RatingSet,
    k: int | None = DEFAULT_TOP_K,
    scope: Scope = FULL_SCOPE,
    quality: float = 1.0,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies (all if ``None``). The model uses all ratings regardless of scope."""
    return recommend_from_model(
        served(ratings, scope.users),
        build_cooccurrence_matrix(ratings, scope.movies),
        k,
        quality,
    )


def recommend_with_fallback(
    ratings: RatingSet, users: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return collaborative recommendations for each of ``users``, padded to ``k`` with the most rated movies.

    ``origin`` gives the source of each row. Cold-start users share one popularity ranking, computed once.
    """

    def fallback_rule(scores: Scores) -> Scores:
        return {"score": scores["collab"], "n_raters": scores["n_raters"]}

    histories = served(ratings, users)
    known_users = histories.frame.select("user_id").distinct()
    signals = [
        build_collab_signal(histories.frame, build_cooccurrence_matrix(ratings)),
        build_popularity_signal(known_users, ratings),
    ]
    ranked = top_candidates(
        signals,
        Ranking([fallback_rule], k, details=["n_raters"], tiebreak="n_raters"),
        histories.shape,
    )

    most_rated = (
        count_raters(ratings.frame).orderBy(desc("n_raters"), "movie_id").limit(k)
    )
    popular_ids = most_rated.selectExpr(
        "sort_array(collect_list(struct(-n_raters, movie_id))).movie_id"
    )
    cold_start_recs = (
        users.select("user_id")
        .subtract(known_users)
        .select("user_id", posexplode(popular_ids.scalar()))
    )
    return (
        to_recommendations(ranked)
        .drop("n_raters")
        .union(cold_start_recs.selectExpr("user_id", "col", "0D", "pos + 1"))
        .withColumn("origin", expr("if(score > 0, 'collaborative', 'popular')"))
    )


def compute_score_terms(
    candidates: DataFrame,
    histories: RatingSet,
    model: Matrix,
    n_terms: int | None = None,
) -> DataFrame:
    """Return ``(user_id, movie_id, score, rated_movie_id, term, rank)`` for the distinct pairs in ``candidates``.

    There is one row per rated movie that contributes a ``term`` to the score, limited to the top ``n_terms`` if given.
    """
    signals = [
        build_collab_signal(histories.frame, model, hide_seen=False),
        Signal(candidates.select(PAIR_KEYS), marks=True),
    ]
    return to_recommendations(
        explain_marked_scores(signals, histories.shape, n_terms)
    ).withColumnRenamed("feature", "rated_movie_id")


def compute_recommendation_terms(
    ratings: RatingSet, k: int = DEFAULT_TOP_K, n_terms: int | None = None
) -> DataFrame:
    """Return the score terms of each user's top ``k`` recommendations."""
    model = build_cooccurrence_matrix(ratings).materialized()
    return compute_score_terms(
        materialize(recommend_from_model(ratings, model, k)), ratings, model, n_terms
    )


def explain_collaborative(
    ratings: RatingSet, k: int = DEFAULT_TOP_K, n_reasons: int = 3
) -> DataFrame:
    """Return the rated movies that contribute most to each recommendation."""
    return compute_recommendation_terms(ratings, k, n_reasons).selectExpr(
        *PAIR_KEYS, "score", "rank AS reason_rank", "rated_movie_id", "term"
    )
