"""The hybrid recommender: a blend of the content and collaborative scores, by default their product."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from screenpick.matrix.blocks import Matrix
from screenpick.matrix.pruning import PanelIndex, top_candidates
from screenpick.matrix.scoring import Ranking, ScoringRule, rank_candidates
from screenpick.matrix.signals import Signal, materialize_models
from screenpick.matrix.tile import Scores
from screenpick.operators.collaborative import collab_rule, build_collab_signal
from screenpick.operators.content import GenreModel
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.operators.ranking import to_recommendations
from screenpick.operators.ratings import RatingSet
from screenpick.operators.scope import FULL_SCOPE, Scope, served
from screenpick.session import run_concurrently
from screenpick.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_TOP_K,
    SCORE_DECIMALS,
    Settings,
)
from screenpick.sources.scratch import materialize

# Score ranges smaller than this are treated as floating-point noise.
_SCORE_TOLERANCE = 1e-9


def build_hybrid_rule(settings: Settings, fit: str = "fit") -> ScoringRule:
    """Build a rule that blends both scores according to ``settings``. Movies with neither score are excluded."""
    offset = settings.offset
    is_scaled = settings.blend == "scaled"

    def blend(scores: Scores) -> Scores:
        content = scores[fit] + offset
        collab = _get_blend_component(scores, "collab")
        if is_scaled:
            content_term = _min_max_scale(scores, fit) / 2
            collab_term = _min_max_scale(scores, "collab") / 2
            score = content_term + collab_term
        else:
            content_term = content
            collab_term = collab
            score = content * collab
        np.copyto(score, collab_term, where=np.isnan(content_term))
        np.copyto(score, content_term, where=np.isnan(collab_term))
        return {"content_score": content, "collab_score": collab, "score": score}

    return blend


def rank_blended_candidates(
    histories: RatingSet,
    cooccurrence: Matrix,
    fit_signal: Signal,
    blends: Sequence[tuple[Settings, str]],
    k: int | None,
    index: PanelIndex | None = None,
) -> DataFrame:
    """Rank candidates for each of ``blends``, which pair settings with the name of a score in ``fit_signal``.

    Both scores of a candidate are computed in the same task, and the top-k limit is applied only after blending.
    Bounds on both scores prune most of a large catalogue for each user. Only scaled blends need a full pass first.
    """
    # Floor both score bounds at 1, so that their product also bounds a movie that has only one of the scores.
    signals = [
        replace(build_collab_signal(histories.frame, cooccurrence), floor=1),
        replace(fit_signal, floor=max(1 - settings.offset for settings, _ in blends)),
    ]
    if scaled_fit_names := sorted(
        {fit for settings, fit in blends if settings.blend == "scaled"}
    ):
        signals = materialize_models(signals)
        signals.append(
            _compute_score_ranges(signals, ["collab", *scaled_fit_names], histories)
        )
    rules = [build_hybrid_rule(*blend) for blend in blends]
    details = ["content_score", "collab_score"]
    return top_candidates(
        signals,
        Ranking(rules, k, SCORE_DECIMALS, details),
        histories.shape,
        index=index,
    )


def recommend_from_models(
    histories: RatingSet,
    genres: GenreModel,
    cooccurrence: Matrix,
    k: int | None = DEFAULT_TOP_K,
    index: PanelIndex | None = None,
) -> DataFrame:
    """Return ``(user_id, movie_id, content_score, collab_score, score, rank)`` using both models and an optional ``index``."""
    fit_signal = genres.signal(genres.profiles(histories.frame))
    return to_recommendations(
        rank_blended_candidates(
            histories, cooccurrence, fit_signal, [(genres.settings, "fit")], k, index
        )
    )


def recommend_hybrid(
    movies: DataFrame,
    ratings: RatingSet,
    k: int | None = DEFAULT_TOP_K,
    settings: Settings = DEFAULT_SETTINGS,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies (all if ``None``) by blended score."""
    inputs = run_concurrently(
        movies.sparkSession,
        lambda: served(ratings, scope.users),
        lambda: GenreModel.of(movies, settings, scope.movies),
        lambda: build_cooccurrence_matrix(ratings, scope.movies).materialized(),
    )
    return recommend_from_models(*inputs, k)


def _get_blend_component(scores: Scores, name: str) -> np.ndarray:
    """Return one component of the blend, caching derived values in ``scores`` for reuse by other rules."""
    if name != "collab":
        return scores[name]
    if "positive_collab" not in scores:
        scores["positive_collab"] = collab_rule(scores)["score"]
    return scores["positive_collab"]


def _min_max_scale(scores: Scores, name: str) -> np.ndarray:
    """Min-max scale a score to [0, 1] per user, returning 1 if the user's minimum and maximum are equal."""
    if (cache_key := f"scaled_{name}") not in scores:
        min_score = scores[f"lowest_{name}"]
        max_score = scores[f"highest_{name}"]
        is_constant = max_score - min_score < _SCORE_TOLERANCE
        scores[cache_key] = (
            np.maximum(_get_blend_component(scores, name) - min_score, 0)
            / np.where(is_constant, np.inf, max_score - min_score)
            + is_constant
        )
    return scores[cache_key]


def _compute_score_ranges(
    signals: Sequence[Signal], names: Sequence[str], histories: RatingSet
) -> Signal:
    """Compute the per-user min and max of each named score. Pruning cannot find the min, so all candidates are scored."""
    extrema = [
        (name, prefix, sign)
        for name in names
        for prefix, sign in (("lowest", -1), ("highest", 1))
    ]
    rules = [
        lambda scores, name=name, sign=sign: {
            "score": sign * _get_blend_component(scores, name)
        }
        for name, _, sign in extrema
    ]
    agg_exprs = (
        f"{sign} * max(if(rule = {i}, score, NULL)) AS {prefix}_{name}"
        for i, (name, prefix, sign) in enumerate(extrema)
    )
    by_user = rank_candidates(signals, Ranking(rules, 1), histories.shape).groupBy(
        "row"
    )
    return Signal(
        materialize(by_user.agg(lit(0).alias("feature"), *map(expr, agg_exprs)))
    )
