"""Test that a published model serves the same recommendations as its source, without repacking or reindexing."""

from contextlib import closing
from pathlib import Path

import pytest

from screenpick.matrix.blocks import Matrix
from screenpick.matrix.pruning import PanelIndex
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.plans import upkeep
from screenpick.plans.serving import ServingModel
from screenpick.queries import recommendations_sql, shared_sql
from screenpick.queries.inputs import load_rating_set
from screenpick.sources.tables import load, load_movies
from screenpick.streaming.lists import LiveHybridLists
from tests.support import assert_tables_equal, histories, rows, run_sql


def test_loaded_index_returns_exact_top_k_when_k_exceeds_head_size(
    tiled, odd_dir, tmp_path, monkeypatch
):
    ratings = load_rating_set(tiled, odd_dir)
    ServingModel.publish(build_cooccurrence_matrix(ratings), f"{tmp_path}/model")
    monkeypatch.delattr(PanelIndex, "of")
    model = ServingModel.load(tiled, f"{tmp_path}/model")
    assert len(model.index.band_of) > 1

    user_histories, expected = histories(odd_dir), []
    for user, history in user_histories.items():
        scores = {}
        for other in user_histories.values():
            if overlap_score := sum(
                history[movie] for movie in history.keys() & other.keys()
            ):
                scores |= {
                    movie: scores.get(movie, 0) + overlap_score
                    for movie in other.keys() - history.keys()
                }
        top_k = sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:15]
        expected += [(user, *entry, rank) for rank, entry in enumerate(top_k, 1)]
    assert rows(model.recommend(ratings, k=15)) == sorted(expected)


def test_narrow_model_is_published_from_store_and_served_without_index(
    spark, odd_dir, tmp_path, monkeypatch
):
    ratings_path = f"{odd_dir}/ratings.parquet"
    store_path = f"{tmp_path}/store"
    model_path = f"{tmp_path}/model"
    with pytest.raises(FileNotFoundError):
        upkeep.publish_model(spark, store_path, model_path)
    upkeep.refresh_model(spark, ratings_path, store_path)
    upkeep.publish_model(spark, store_path, model_path)
    assert ServingModel.load(spark, model_path).index is None

    monkeypatch.delattr(Matrix, "from_cells")
    upkeep.serve_from_model(spark, model_path, ratings_path, f"{tmp_path}/out")
    recs = spark.read.parquet(f"{tmp_path}/out/lists").toArrow()
    assert_tables_equal(recs, run_sql(recommendations_sql.COLLABORATIVE_LISTS, odd_dir))


def test_failed_publish_leaves_no_partial_output(tiled, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    monkeypatch.setattr(PanelIndex, "of", fail)
    wide_matrix = Matrix.from_cells(
        tiled.range(10_000).selectExpr("id div 100", "id % 100", "1")
    )
    with pytest.raises(OSError, match="stopped"):
        ServingModel.publish(wide_matrix, f"{tmp_path}/model")
    assert not list(tmp_path.iterdir())


def test_live_hybrid_lists_reuse_wide_model_index_across_batches(
    tiled, odd_dir, tmp_path, monkeypatch
):
    updates = load(tiled, odd_dir, "rating_updates")
    with closing(
        LiveHybridLists(tiled, str(tmp_path), load_movies(tiled, odd_dir))
    ) as job:
        job.seed(load(tiled, odd_dir, "ratings"))
        job.apply(updates.where("delivery <= 6"), 1)
        monkeypatch.delattr(PanelIndex, "of")
        job.apply(updates.where("delivery > 6"), 2)
        assert len(list(Path(job._published).glob("*/index"))) == 1
    assert not list(Path(job._published).iterdir())

    expected_sql = f"""
    WITH users AS (SELECT user_id FROM rating_updates WHERE {shared_sql.IS_VALID_RATING}),
    served AS (FROM {shared_sql.ALL_RATINGS} SEMI JOIN users USING (user_id)),
    {shared_sql.current("ratings", "evidence")}, {shared_sql.cooccurrence("evidence")},
    {shared_sql.current("served")}, {shared_sql.collab_scores()}, {shared_sql.CONTENT}, {shared_sql.HYBRID}
    {shared_sql.ranked("hybrid")}"""
    assert_tables_equal(
        job.result().drop("model_version").toArrow(), run_sql(expected_sql, odd_dir)
    )
