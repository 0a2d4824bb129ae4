"""Offline evaluation of recommenders on held-out ratings.

``split`` is always the result of :func:`screenpick.operators.ratings.split_holdout`, materialized for reuse.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from math import log2

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    when,
    zeroifnull,
)

from screenpick.functions.numbers import correlation, round_half_up
from screenpick.functions.ratings import is_like, polarity
from screenpick.matrix.pruning import top_candidates
from screenpick.matrix.scoring import Ranking, score_marked
from screenpick.matrix.signals import Signal
from screenpick.operators.collaborative import (
    collab_rule,
    build_collab_signal,
    build_popularity_signal,
    recommend_collaborative,
)
from screenpick.operators.content import GenreModel, compute_content_scores
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.operators.hybrid import recommend_from_models
from screenpick.operators.joins import hint_shuffle_join
from screenpick.operators.profiles import (
    build_movie_vectors,
    build_user_profiles,
    build_weighted_vectors,
)
from screenpick.operators.ranking import exclude_seen
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.operators.scope import restrict_scope, served
from screenpick.session import run_concurrently
from screenpick.settings import DEFAULT_TOP_K, SCORE_DECIMALS
from screenpick.sources.scratch import materialize


def evaluate_collaborative(split: RatingSet, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Compute hits, recall and NDCG of the collaborative recommendations for each user with a held-out like."""
    recommendations = recommend_collaborative(split.where("NOT held_out"), k)
    ideal_dcg = lit(list(accumulate(1 / log2(rank + 1) for rank in range(1, k + 1))))
    return (
        split.frame.where(col("held_out") & is_like())
        .join(recommendations, PAIR_KEYS, "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("n_relevant"),
            count("rank").alias("hits"),
            expr("sum(1 / log2(rank + 1)) AS gain"),
        )
        .withColumn(
            "ndcg",
            zeroifnull("gain")
            / element_at(ideal_dcg, expr(f"int(least(n_relevant, {k}))")),
        )
        .selectExpr(
            "user_id", "n_relevant", "hits", "hits / n_relevant AS recall", "ndcg"
        )
    )


def evaluate_content(split: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute per-user ``auc``: the fraction of held-out like/dislike pairs that content scores rank correctly.

    Pairs are counted with running totals over the scores, so they are never enumerated.
    """
    profiles = build_user_profiles(
        split.where("NOT held_out"), build_movie_vectors(movies)
    )
    scored = compute_content_scores(
        split.where("held_out").select(*PAIR_KEYS, is_like().alias("liked")),
        profiles,
        movies,
    )
    scored = scored.withColumn(
        "score", round_half_up("score", SCORE_DECIMALS)
    ).repartition("user_id")
    dislike_count = count_if(~col("liked"))
    cumulative_dislikes = dislike_count.over(
        Window.partitionBy("user_id").orderBy("score")
    )
    tied_dislikes = dislike_count.over(Window.partitionBy("user_id", "score"))
    return (
        scored.withColumn(
            "beaten", when(col("liked"), cumulative_dislikes - tied_dislikes / 2)
        )
        .groupBy("user_id")
        .agg(
            count_if("liked").alias("n_liked"),
            dislike_count.alias("n_disliked"),
            F.sum("beaten").alias("in_order"),
        )
        .where("n_liked > 0 AND n_disliked > 0")
        .selectExpr(
            "user_id",
            "n_liked",
            "n_disliked",
            "in_order / (n_liked * n_disliked) AS auc",
        )
    )


def sweep_like_threshold(
    split: DataFrame,
    movies: DataFrame,
    thresholds: Sequence[float] = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0),
) -> DataFrame:
    """Compute the correlation of genre fit with held-out ratings for each like threshold, in a single pass."""
    threshold_by_col = {f"at_{i}": threshold for i, threshold in enumerate(thresholds)}
    vectors = build_weighted_vectors(movies)
    profiles = (
        split.where("NOT held_out")
        .join(vectors, "movie_id")
        .groupBy("user_id", "genre")
        .agg(
            *(
                F.sum(polarity(threshold) * col("weight")).alias(name)
                for name, threshold in threshold_by_col.items()
            )
        )
    )
    fit_scores = (
        split.where("held_out")
        .join(vectors, "movie_id")
        .join(hint_shuffle_join(profiles), ["user_id", "genre"], "left")
        .groupBy(*PAIR_KEYS, "rating")
        .agg(
            *(
                expr(f"coalesce(sum({name} * idf * weight), 0) AS {name}")
                for name in threshold_by_col
            )
        )
    )
    correlations = array(*(correlation(name, "rating") for name in threshold_by_col))
    metrics = fit_scores.agg(
        count("*").alias("n_ratings"), correlations.alias("correlation")
    )
    threshold_rows = inline(
        arrays_zip(
            lit([float(value) for value in thresholds]).alias("threshold"),
            "correlation",
        )
    )
    return metrics.select("n_ratings", threshold_rows).select(
        "threshold", "n_ratings", "correlation"
    )


def cross_validate_collaborative(ratings: RatingSet, n_folds: int = 5) -> DataFrame:
    """Compute per-fold RMSE and MAE, predicting ratings as the user's co-occurrence-weighted mean in the other folds."""
    fold = expr(
        f"int(pmod(pmod(user_id, {n_folds}) + pmod(movie_id, {n_folds}), {n_folds}))"
    )

    def compute_weighted_sums(fold_index: int) -> DataFrame:
        training = ratings.where(fold != fold_index)
        history = training.frame.selectExpr(
            *PAIR_KEYS, "rating AS total", "1 AS weight"
        )
        test_mask = Signal(
            ratings.frame.where(fold == fold_index).select(PAIR_KEYS), marks=True
        )
        return score_marked(
            [Signal(history, build_cooccurrence_matrix(training)), test_mask],
            ratings.shape,
        )

    weighted_sums = reduce(
        DataFrame.union, map(compute_weighted_sums, range(n_folds))
    ).toDF(*PAIR_KEYS, "total", "weight")
    return (
        ratings.frame.join(weighted_sums, PAIR_KEYS, "left")
        .select(fold.alias("fold"), expr("try_divide(total, weight) - rating AS error"))
        .groupBy("fold")
        .agg(
            expr("count(*) AS n_ratings"),
            expr("count(error) AS n_predicted"),
            expr("sqrt(avg(error * error)) AS rmse"),
            expr("avg(abs(error)) AS mae"),
        )
    )


def evaluate_recommendations(
    recommendations: DataFrame, n_rules: int, relevant: DataFrame
) -> DataFrame:
    """Return ``(rule, n_users, hits, hit_rate, recall)`` for each rule, measured against the ``relevant`` pairs.

    The first columns of ``recommendations`` must be rule index, user and movie. Rules without hits still get a row.
    """
    recommendations = recommendations.select(recommendations.columns[:3]).toDF(
        "rule", *PAIR_KEYS
    )
    ground_truth = relevant.select(
        *PAIR_KEYS, (1 / count("*").over(Window.partitionBy("user_id"))).alias("share")
    )
    # The rules mostly recommend the same movies, so shuffle each pair once with a bitmask of the rules that produced it.
    bitmask_exprs = (
        f"bit_or(if(rule div 64 = {word_index}, shiftleft(1L, rule % 64), 0))"
        for word_index in range(n_rules // 64 + 1)
    )
    hit_stats = (
        recommendations.groupBy(PAIR_KEYS)
        .agg(expr(f"array({', '.join(bitmask_exprs)}) AS rules"))
        .join(ground_truth, PAIR_KEYS)
        .withColumn("rule", explode(lit(list(range(n_rules)))))
        .where("getbit(rules[int(rule div 64)], rule % 64) = 1")
        .groupBy("rule")
        .agg(
            count("*").alias("hits"),
            count_distinct("user_id").alias("n_hit"),
            F.sum("share").alias("recalled"),
        )
    )
    user_counts = relevant.selectExpr("count(DISTINCT user_id) AS n_users").withColumn(
        "rule", explode(lit(list(range(n_rules))))
    )
    rate_exprs = [
        "try_divide(n_hit, n_users) AS hit_rate",
        "try_divide(recalled, n_users) AS recall",
    ]
    return (
        user_counts.join(hit_stats, "rule", "left")
        .fillna(0)
        .selectExpr("rule", "n_users", "hits", *rate_exprs)
    )


def compare_recommenders(
    ratings: RatingSet,
    test_ratings: DataFrame,
    movies: DataFrame,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Backtest the three recommenders and a popularity baseline on the new likes in a later period's current ratings."""
    known_users = ratings.frame.select("user_id").distinct()
    relevant = materialize(
        restrict_scope(
            exclude_seen(test_ratings.where(is_like()), ratings.frame), known_users
        )
    )
    histories = served(ratings, relevant)
    genre_model = GenreModel.of(movies)
    cooccurrence = build_cooccurrence_matrix(ratings).materialized()
    signals = [
        build_collab_signal(histories.frame, cooccurrence),
        build_popularity_signal(relevant.select("user_id").distinct(), ratings),
    ]
    rules = [collab_rule, lambda scores: {"score": scores["n_raters"]}]
    recommendations = run_concurrently(
        movies.sparkSession,
        lambda: top_candidates(signals, Ranking(rules, k), histories.shape).select(
            "rule", "row", "col"
        ),
        lambda: genre_model.recommend(histories, k).select(lit(2), *PAIR_KEYS),
        lambda: recommend_from_models(histories, genre_model, cooccurrence, k).select(
            lit(3), *PAIR_KEYS
        ),
    )
    names = ["collaborative", "popular", "content", "hybrid"]
    metrics = evaluate_recommendations(
        reduce(DataFrame.union, recommendations), len(names), relevant
    )
    return metrics.select(
        get(lit(names), "rule").alias("recommender"), *metrics.columns[1:]
    )
