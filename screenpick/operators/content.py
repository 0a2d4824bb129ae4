"""The content-based recommender.

A movie's score is an offset plus the sum, over its genres, of the user's affinity times the genre's
weight times the movie's weight. A movie needs no ratings to be recommended.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenpick.functions.numbers import round_half_up
from screenpick.matrix.blocks import Matrix
from screenpick.matrix.narrowing import DuplicateColumnPruning
from screenpick.matrix.scoring import (
    Ranking,
    ScoringRule,
    rank_candidates,
    score_unmarked,
)
from screenpick.matrix.signals import Signal
from screenpick.matrix.tiling import MatrixSize
from screenpick.operators.joins import hint_shuffle_join
from screenpick.operators.profiles import (
    build_movie_vectors,
    build_user_profiles,
    weight_profiles,
    build_weighted_vectors,
    with_idf,
)
from screenpick.operators.ranking import to_recommendations
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.operators.scope import FULL_SCOPE, Ids, Scope, restrict_scope, served
from screenpick.settings import (
    DEFAULT_SETTINGS,
    DEFAULT_TOP_K,
    SCORE_DECIMALS,
    Settings,
)
from screenpick.sources.scratch import materialize

# Matrices require numeric ids, so each genre is identified by its 64-bit hash.
GENRE_ID_EXPR = "xxhash64(genre) AS genre_id"


@dataclass(frozen=True)
class GenreModel:
    """Content scoring model: movie vectors for building profiles and a weighted genre-by-candidate matrix."""

    vectors: DataFrame
    matrix: Matrix
    settings: Settings

    @classmethod
    def of(
        cls,
        movies: DataFrame,
        settings: Settings = DEFAULT_SETTINGS,
        candidates: Ids = None,
    ) -> Self:
        vectors = build_movie_vectors(movies, keep_empty=True)
        candidate_vectors = restrict_scope(vectors, movies=candidates)
        cells = with_idf(candidate_vectors, movies, settings.frozen_weights).selectExpr(
            GENRE_ID_EXPR, "movie_id", "idf * weight"
        )
        return cls(vectors, Matrix.from_cells(cells), settings)

    def profiles(self, ratings: DataFrame) -> DataFrame:
        return build_user_profiles(ratings, self.vectors, self.settings.like_threshold)

    def signal(self, profiles: DataFrame) -> Signal:
        """Build the ``fit`` signal: the content score without its offset."""
        return Signal(
            profiles.selectExpr("user_id", GENRE_ID_EXPR, "affinity AS fit"),
            self.matrix,
        )

    def rule(self) -> ScoringRule:
        offset = self.settings.offset
        return lambda scores: {"score": scores["fit"] + offset}

    def scores(self, ratings: RatingSet) -> DataFrame:
        """Return unordered ``(user_id, movie_id, score)`` rows for all unrated candidates."""
        signals = [
            self.signal(self.profiles(ratings.frame)),
            Signal(ratings.frame.select(PAIR_KEYS), marks=True),
        ]
        return to_recommendations(score_unmarked(signals, self.rule(), ratings.shape))

    def recommend(
        self,
        ratings: RatingSet,
        k: int | None = DEFAULT_TOP_K,
        profiles: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``(user_id, movie_id, score, rank)``, reusing precomputed ``profiles`` if given.

        Movies with identical genres tie and the lowest ids rank first, so only the first few of them are scored.
        """
        fit_signal = self.signal(
            self.profiles(ratings.frame) if profiles is None else profiles
        )
        seen_signal = Signal(ratings.frame.select(PAIR_KEYS), marks=True)
        ranking = Ranking([self.rule()], k, SCORE_DECIMALS)
        return to_recommendations(
            rank_candidates(
                [fit_signal, seen_signal],
                ranking,
                ratings.shape,
                DuplicateColumnPruning,
            )
        )


def recommend_content(
    movies: DataFrame,
    ratings: RatingSet,
    k: int | None = DEFAULT_TOP_K,
    settings: Settings = DEFAULT_SETTINGS,
    scope: Scope = FULL_SCOPE,
) -> DataFrame:
    """Return the top ``k`` unrated catalogue movies (all if ``None``) for each user who rated a catalogue movie."""
    return GenreModel.of(movies, settings, scope.movies).recommend(
        served(ratings, scope.users), k
    )


def compute_genre_contributions(
    candidates: DataFrame, profiles: DataFrame, movies: DataFrame, settings: Settings
) -> DataFrame:
    """Expand each catalogue candidate to one row per ``genre``, with its ``contribution`` to the score.

    A movie without genre tokens gets one row with a null genre.
    """
    return (
        candidates.join(
            build_weighted_vectors(movies, settings.frozen_weights), "movie_id"
        )
        .join(hint_shuffle_join(profiles), ["user_id", "genre"], "left")
        .selectExpr(
            *candidates.columns,
            "genre",
            "coalesce(affinity * idf * weight, 0) AS contribution"
        )
    )


def compute_content_scores(
    candidates: DataFrame,
    profiles: DataFrame,
    movies: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``score`` to distinct user-movie pairs. Movies missing from the catalogue are dropped."""
    return (
        compute_genre_contributions(candidates, profiles, movies, settings)
        .groupBy(candidates.columns)
        .agg((F.sum("contribution") + settings.offset).alias("score"))
    )


def explain_content(
    movies: DataFrame, ratings: RatingSet, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each genre's contribution to the score of each recommendation."""
    model = GenreModel.of(movies)
    profiles = model.profiles(ratings.frame)
    genre_contributions = compute_genre_contributions(
        model.recommend(ratings, k, profiles), profiles, movies, model.settings
    )
    contribution = round_half_up("contribution", SCORE_DECIMALS).alias("contribution")
    return genre_contributions.where("genre IS NOT NULL").select(
        *PAIR_KEYS, "genre", contribution, "score"
    )


def find_audience_for_unrated_movies(
    movies: DataFrame, ratings: RatingSet, k: int = 100
) -> DataFrame:
    """Return the ``k`` users whose profiles best match each movie that has genres but no ratings.

    Scoring is transposed: distinct genre lists are the rows, scored once each, and users are the candidates.
    """
    unrated = materialize(
        movies.join(
            ratings.frame.select("movie_id").distinct(), "movie_id", "left_anti"
        ).selectExpr("movie_id", "sort_array(genres) AS genres")
    )
    genre_lists = unrated.groupBy("genres").agg(F.min("movie_id").alias("movie_id"))
    genre_vectors = build_movie_vectors(genre_lists)
    weights = genre_vectors.selectExpr("movie_id", GENRE_ID_EXPR, "weight AS fit")

    model = GenreModel.of(movies)
    profiles = Matrix.from_cells(
        weight_profiles(model.profiles(ratings.frame), movies).selectExpr(
            GENRE_ID_EXPR, "user_id", "affinity"
        ),
        MatrixSize(ratings.shape.cells, model.matrix.shape.rows, ratings.shape.rows),
    )
    size = MatrixSize.of(genre_vectors, "movie_id", "genre")
    audiences = rank_candidates(
        [Signal(weights, profiles)], Ranking([model.rule()], k, SCORE_DECIMALS), size
    )
    return (
        unrated.join(genre_lists.withColumnRenamed("movie_id", "row"), "genres")
        .join(audiences, "row")
        .selectExpr("movie_id", "col AS user_id", "score", "rank")
    )
