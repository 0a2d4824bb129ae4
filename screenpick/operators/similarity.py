"""Item-item nearest neighbours by audience overlap, rating correlation and genre similarity."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, sqrt

from screenpick.functions.numbers import round_half_up
from screenpick.matrix.blocks import Block, Matrix
from screenpick.matrix.pairs import COUNT, pair_sums
from screenpick.matrix.scoring import Ranking, rank_candidates
from screenpick.matrix.signals import Signal
from screenpick.matrix.tile import Scores
from screenpick.matrix.tiling import MatrixSize
from screenpick.operators.collaborative import recommend_from_sparse_model
from screenpick.operators.content import GENRE_ID_EXPR
from screenpick.operators.cooccurrence import MEMBERSHIP_EXPRS, count_raters
from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.operators.profiles import explode_genres, with_idf
from screenpick.operators.ranking import top_k
from screenpick.operators.ratings import RatingSet
from screenpick.settings import DEFAULT_TOP_K, SCORE_DECIMALS, SIMILARITY_DECIMALS
from screenpick.sources.scratch import materialize

N_NEIGHBOURS = 20

# Similarities that differ by more than this cannot tie after rounding.
_SIMILARITY_TOLERANCE = 10.0 ** (1 - SIMILARITY_DECIMALS)


def _select_top_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs,
        ["movie_id"],
        [round_half_up("similarity", SIMILARITY_DECIMALS).desc(), "similar_id"],
        k,
    )


def find_similar_by_audience(ratings: RatingSet, k: int = N_NEIGHBOURS) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity: common raters / sqrt(product of rater counts)."""

    def get_candidate_mask(block: Block) -> np.ndarray:
        return block.row_leaders(block.values[0], k + 1, _SIMILARITY_TOLERANCE)

    rater_counts = prepare_skew_join_lookup(count_raters(ratings.frame))
    memberships = ratings.frame.join(rater_counts, "movie_id").selectExpr(
        *MEMBERSHIP_EXPRS, "1 / sqrt(n_raters) AS weight"
    )
    # The summed weights equal the similarity up to floating-point error, which is accurate enough to prune
    # pairs within each block. Similarity is then recomputed from exact counts for the remaining candidates.
    pairs = (
        pair_sums(memberships, ratings.shape, [("weight", "weight"), COUNT])
        .to_cells(
            "movie_id", "similar_id", "estimate", "n_common", keep=get_candidate_mask
        )
        .where("movie_id != similar_id")
        .join(rater_counts, "movie_id")
        .join(rater_counts.toDF("similar_id", "n_other"), "similar_id")
    )
    similarity = "n_common / sqrt(double(n_raters) * n_other) AS similarity"
    return _select_top_neighbours(
        pairs.selectExpr(
            "movie_id", "similar_id", "bigint(n_common) AS n_common", similarity
        ),
        k,
    )


def recommend_from_neighbours(
    ratings: RatingSet, k: int = DEFAULT_TOP_K, n_neighbours: int = N_NEIGHBOURS
) -> DataFrame:
    """Recommend by item-based kNN, summing rating * similarity over rated movies with the candidate as a neighbour."""
    neighbours = find_similar_by_audience(ratings, n_neighbours).select(
        "movie_id", "similar_id", "similarity"
    )
    n_movies = ratings.shape.cols
    model = Matrix.from_cells(
        neighbours, MatrixSize(n_movies * n_neighbours, n_movies, n_movies)
    )
    return recommend_from_sparse_model(ratings, model, k, SCORE_DECIMALS)


def find_similar_by_rating(
    ratings: RatingSet, k: int = N_NEIGHBOURS, min_common: int = 5
) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by Pearson correlation of ratings from common raters."""

    def get_candidate_mask(block: Block) -> np.ndarray:
        n, x, y, xx, yy, xy = block.values
        covariance = n * xy - x * y
        is_eligible = (n >= min_common) & (covariance > 0)
        denominator = np.sqrt(
            np.where(is_eligible, (n * xx - x * x) * (n * yy - y * y), np.inf)
        )
        return is_eligible & block.row_leaders(
            covariance / denominator, k + 1, _SIMILARITY_TOLERANCE
        )

    memberships = ratings.frame.selectExpr(
        *MEMBERSHIP_EXPRS, "rating", "rating * rating AS square"
    )
    sum_specs = {
        "n": COUNT,
        "x": ("rating", None),
        "y": (None, "rating"),
        "xx": ("square", None),
        "yy": (None, "square"),
        "xy": ("rating", "rating"),
    }
    # Ratings are multiples of 0.5, so the sums are exact and constant ratings have exactly zero covariance.
    pearson = round_half_up(
        expr("(n * xy - x * y) / sqrt((n * xx - x * x) * (n * yy - y * y))"),
        SIMILARITY_DECIMALS,
    )
    pairs = (
        pair_sums(memberships, ratings.shape, list(sum_specs.values()))
        .to_cells("movie_id", "similar_id", *sum_specs, keep=get_candidate_mask)
        .where("movie_id != similar_id")
        .select(
            "movie_id",
            "similar_id",
            expr("bigint(n) AS n_common"),
            pearson.alias("similarity"),
        )
        .where("similarity > 0")
    )
    return top_k(
        pairs, ["movie_id"], [desc("similarity"), desc("n_common"), "similar_id"], k
    )


def find_similar_by_genre(movies: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's ``k`` nearest neighbours by cosine similarity of IDF-weighted genre vectors.

    Movies with the same genre set have identical vectors, so each set is scored once, represented by
    its lowest movie id. Only the ``k + 1`` lowest ids in a set can be neighbours of any movie.
    """

    def mask_non_positive(scores: Scores) -> Scores:
        return {"score": np.where(scores["cosine"] > 0, scores["cosine"], np.nan)}

    genre_sets = movies.selectExpr(
        "movie_id", "sort_array(array_distinct(genres)) AS genres"
    )
    candidates = materialize(top_k(genre_sets, ["genres"], ["movie_id"], k + 1))
    representatives = candidates.where("rank = 1")

    def build_unit_vectors(subset: DataFrame) -> DataFrame:
        norm = sqrt(F.sum(expr("idf * idf")).over(Window.partitionBy("movie_id")))
        return (
            with_idf(explode_genres(subset), movies)
            .where("idf != 0")
            .withColumn("cosine", col("idf") / norm)
        )

    model_size = MatrixSize.of(explode_genres(candidates), "genre", "movie_id")
    model = Matrix.from_cells(
        build_unit_vectors(candidates).selectExpr(GENRE_ID_EXPR, "movie_id", "cosine"),
        model_size,
    )
    signal = Signal(
        build_unit_vectors(representatives).selectExpr(
            "movie_id", GENRE_ID_EXPR, "cosine"
        ),
        model,
    )
    signal_size = MatrixSize(model_size.cells, model_size.cols, model_size.rows)
    ranked = rank_candidates(
        [signal], Ranking([mask_non_positive], k + 1, SIMILARITY_DECIMALS), signal_size
    )
    pairs = genre_sets.join(
        representatives.selectExpr("genres", "movie_id AS row"), "genres"
    ).join(ranked, "row")
    neighbours = pairs.where("movie_id != col").selectExpr(
        "movie_id", "col AS similar_id", "score AS similarity"
    )
    return _select_top_neighbours(neighbours, k)
