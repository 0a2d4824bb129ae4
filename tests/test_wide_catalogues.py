"""Shuffle volume for wide catalogues: the fan-out of ratings to panels and the model rows sent to each shard."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from screenpick.matrix import pruning, routing, scoring
from screenpick.matrix.blocks import Matrix
from screenpick.matrix.product import rank_positive
from screenpick.matrix.signals import Signal
from screenpick.matrix.tiling import MatrixSize
from screenpick.operators import hybrid
from screenpick.operators.collaborative import (
    build_collab_signal,
    compute_collaborative_scores,
    recommend_from_model,
)
from screenpick.operators.content import GenreModel
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.operators.ranking import to_recommendations
from screenpick.operators.ratings import RatingSet
from screenpick.queries.inputs import load_current_ratings
from screenpick.sources.tables import load_movies
from tests.support import assert_tables_equal

N_MARKETS, BLOCKBUSTER = 27, 4217


@pytest.fixture(scope="module")
def markets(spark, large_dir):
    """Split users into markets, each with its own copy of all but one movie, so no candidate set fits every user."""
    session = spark.newSession()
    session.conf.set("spark.screenpick.panel_cells", 2_000_000)
    market_movie_id = expr(
        f"if(movie_id = {BLOCKBUSTER}, movie_id, xxhash64(movie_id, market))"
    )
    ratings = load_current_ratings(session, large_dir).withColumn(
        "market", expr(f"pmod(xxhash64(user_id), {N_MARKETS})")
    )
    ratings = RatingSet.of(
        ratings.withColumn("movie_id", market_movie_id).select(
            "user_id", "movie_id", "rating"
        )
    )
    movies = load_movies(session, large_dir).withColumn(
        "market", expr(f"explode(sequence(0L, {N_MARKETS - 1}))")
    )
    genres = GenreModel.of(
        movies.withColumn("movie_id", market_movie_id).drop("market").distinct()
    )
    return SimpleNamespace(
        ratings=ratings,
        genres=genres,
        model=build_cooccurrence_matrix(ratings).materialized(),
    )


@pytest.fixture
def traffic(monkeypatch):
    """Record the panel count per pruned pass (``panels``) and the first signal's routed entry counts (``visits``)."""
    metrics = SimpleNamespace(panels=[], visits=[])
    original_place = pruning._place
    original_visiting = scoring.visiting

    def spy_place(*args):
        models, panel_to_band = original_place(*args)
        metrics.panels.append(len(panel_to_band))
        return models, panel_to_band

    def spy_visiting(*args):
        shards = original_visiting(*args)
        metrics.visits.append(shards.rows.where("signal = 0").count())
        return shards

    monkeypatch.setattr(pruning, "_place", spy_place)
    for module in (pruning, scoring):
        monkeypatch.setattr(module, "visiting", spy_visiting)
    return metrics


def test_rating_fan_out_is_low_in_separate_markets_and_lower_with_approximation(
    markets, traffic
):
    ratings, model = markets.ratings, markets.model
    sample_signal = build_collab_signal(ratings.frame.where("user_id % 10 = 0"), model)
    unpruned = to_recommendations(rank_positive([sample_signal], ratings.shape, 10))
    assert_tables_equal(
        recommend_from_model(ratings, model).where("user_id % 10 = 0").toArrow(),
        unpruned.toArrow(),
    )
    recommend_from_model(ratings, model, quality=0.95)
    n_routed_exact, n_routed_approx = traffic.visits
    assert (
        traffic.panels[0] > 50
        and n_routed_exact < 0.15 * traffic.panels[0] * ratings.shape.cells
    )
    assert n_routed_approx < 0.95 * n_routed_exact


def test_product_blend_fan_out_is_low_in_separate_markets(
    markets, traffic, monkeypatch
):
    pruned = hybrid.recommend_from_models(
        markets.ratings, markets.genres, markets.model
    )
    assert traffic.visits[0] < 0.2 * traffic.panels[0] * markets.ratings.shape.cells
    monkeypatch.setattr(
        hybrid, "top_candidates", lambda *args, index: scoring.rank_candidates(*args)
    )
    unpruned = hybrid.recommend_from_models(
        markets.ratings.where("user_id % 40 = 0"), markets.genres, markets.model
    )
    assert_tables_equal(pruned.where("user_id % 40 = 0").toArrow(), unpruned.toArrow())


def test_rating_shuffle_volume_is_bounded_with_40k_movies(spark, traffic):
    popular_movie_expr = "floor(pow(300, pmod(xxhash64(id, n), 1000) / 1000))"
    movie_id_expr = f"explode(array_union(array(2 * id, 2 * id + 1), transform(sequence(1, 5), n -> {popular_movie_expr}))) AS movie_id"
    session = spark.newSession()
    session.conf.set("spark.screenpick.panel_cells", 1_000_000)
    ratings = RatingSet.of(
        session.range(20_000).selectExpr("id AS user_id", movie_id_expr, "4D AS rating")
    )
    assert (
        recommend_from_model(ratings, build_cooccurrence_matrix(ratings)).count()
        == 200_000
    )
    assert traffic.panels[0] > 3 and sum(traffic.visits) <= 1.5 * ratings.shape.cells


def test_shard_receives_only_model_rows_for_its_movies(tiled, monkeypatch):
    routed_dfs, original_route = [], routing.route
    monkeypatch.setattr(
        routing,
        "route",
        lambda *args: routed_dfs.append(original_route(*args)) or routed_dfs[-1],
    )
    ratings = RatingSet.of(
        tiled.range(900).selectExpr(
            "id div 3 AS user_id", "id AS movie_id", "2D AS rating"
        )
    )
    model = Matrix.from_cells(
        tiled.range(9_000).selectExpr("id div 3", "id div 9 * 3 + id % 3", "1")
    )
    assert (
        compute_collaborative_scores(ratings, model)
        .where("score = 6 AND movie_id div 3 = user_id")
        .count()
        == 900
    )
    assert routed_dfs[0].selectExpr(
        "count(DISTINCT tile) > 3", "sum(size(cols))"
    ).first() == (True, 2_700)


def test_row_is_routed_only_to_panels_with_its_marked_candidates(tiled, traffic):
    model = Matrix.from_cells(
        tiled.range(10_000).selectExpr("id div 100", "id % 100", "1"),
        MatrixSize.dense(100, 100),
    )
    entries = tiled.range(100).selectExpr("id AS row", "id AS feature", "2 AS fit")
    signals = [Signal(entries, model), Signal(entries.drop("fit"), marks=True)]
    assert (
        scoring.score_marked(signals, MatrixSize(200, 100, 100))
        .where("fit = 2")
        .count()
        == 100
    )
    assert traffic.visits == [100]
