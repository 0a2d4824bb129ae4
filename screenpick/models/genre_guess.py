"""Predict a genre for unlabelled movies from their tags and raters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    explode,
    expr,
    inline_outer,
    lit,
)

from screenpick.functions.genres import NON_GENRE_LABELS
from screenpick.functions.numbers import round_half_up
from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.operators.ranking import top_k
from screenpick.operators.tags import count_tags
from screenpick.settings import SIMILARITY_DECIMALS
from screenpick.sources.scratch import materialize

# A rater is far less informative about a movie than a tag.
_TAG_WEIGHT, _RATER_WEIGHT = 1.0, 0.3

# Pseudo-count of average movies used to smooth each feature towards the genre prior.
_SMOOTHING = 5

# Weight of the genre prior, which alone determines the prediction for a movie with no features.
_PRIOR_WEIGHT = 0.1


def predict_genres(
    movies: DataFrame, tags: DataFrame, pairs: DataFrame, hold_out: Column
) -> DataFrame:
    """Return ``(movie_id, held_out, genre)`` for unlabelled movies and labelled movies selected by ``hold_out``.

    Each tag and rater is a feature. Its vote for a genre is the genre's frequency among training movies with
    that feature minus its frequency among all training movies. Votes are divided by the square root of the
    movie's number of features of that type, so that a large number of raters cannot dominate the tags.
    """
    catalogue = (
        movies.withColumn("labels", array_except("genres", lit(list(NON_GENRE_LABELS))))
        .withColumn("held_out", expr("size(labels) > 0") & hold_out)
        .withColumn("training", expr("size(labels) > 0 AND NOT held_out"))
    )
    training = catalogue.where("training").select("movie_id", "labels")
    targets = catalogue.where("NOT training").select("movie_id", "held_out")
    features = materialize(
        count_tags(tags)
        .selectExpr("movie_id", "true AS is_tag", "xxhash64(tag) AS clue")
        .union(pairs.selectExpr("movie_id", "false", "user_id"))
    )

    feature_keys = ["is_tag", "clue"]
    train_features = features.join(training, "movie_id")
    target_features = features.join(targets, "movie_id", "left_semi")
    feature_counts = target_features.groupBy("movie_id", "is_tag").agg(
        count("*").alias("n_clues")
    )
    weight_expr = f"if(is_tag, {_TAG_WEIGHT}D, {_RATER_WEIGHT}D) / sqrt(n_clues) / (n_seen + {_SMOOTHING}) AS weight"
    weighted_features = (
        target_features.join(
            prepare_skew_join_lookup(feature_counts), ["movie_id", "is_tag"]
        )
        .join(
            train_features.groupBy(feature_keys).agg(count("*").alias("n_seen")),
            feature_keys,
        )
        .selectExpr("movie_id", *feature_keys, "n_seen", weight_expr)
    )
    genre_counts = (
        train_features.withColumn("genre", explode("labels"))
        .groupBy(*feature_keys, "genre")
        .count()
    )
    votes = (
        weighted_features.join(genre_counts, feature_keys)
        .groupBy("movie_id", "genre")
        .agg(expr("sum(weight * count) AS votes"))
    )
    total_weights = weighted_features.groupBy("movie_id").agg(
        expr("sum(weight * n_seen) AS turnout")
    )

    frequency = col("count") / training.selectExpr("count(*)").scalar()
    priors = (
        training.selectExpr("explode(labels) AS genre")
        .groupBy("genre")
        .count()
        .withColumn("prior", frequency)
    )
    candidates = (
        targets.select(
            "*",
            inline_outer(
                priors.selectExpr("collect_list(struct(genre, prior))").scalar()
            ),
        )
        .join(votes, ["movie_id", "genre"], "left")
        .join(total_weights, "movie_id", "left")
        .withColumn(
            "score",
            expr(
                f"coalesce(votes, 0) + ({_PRIOR_WEIGHT}D - coalesce(turnout, 0)) * prior"
            ),
        )
    )
    predictions = top_k(
        candidates,
        ["movie_id"],
        [round_half_up("score", SIMILARITY_DECIMALS).desc(), "genre"],
        1,
    )
    return predictions.select("movie_id", "held_out", "genre")
