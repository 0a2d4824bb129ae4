"""Test physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest

from screenpick.operators.graph import find_k_core, find_connected_components
from screenpick.operators.joins import is_broadcastable
from screenpick.operators.ratings import RatingSet
from screenpick.operators.similarity import find_similar_by_audience
from screenpick.operators.tags import movie_tag_vectors
from screenpick.queries import delivered_scores, likeness, steps
from screenpick.sources import scratch
from tests.support import get_query_plan


def test_scan_prunes_columns_and_pushes_down_validity_filter(spark, small_dir):
    plan = get_query_plan(steps.net_polarity(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint,rating:double>" in plan
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(rating,0.5\)", plan)


def test_rating_deduplication_uses_partial_hash_aggregation_and_one_shuffle(
    spark, small_dir
):
    plan = get_query_plan(steps.rating_polarity(spark, small_dir))
    assert "partial_max" in plan and "Sort" not in plan
    assert plan.count("hashpartitioning") == 1


def test_top_k_uses_window_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in get_query_plan(
        likeness.next_movie_transitions(spark, small_dir)
    )


def test_diversification_iterations_share_one_shuffle_by_user(spark, small_dir):
    plan = get_query_plan(delivered_scores.diversify_recommendations(spark, small_dir))
    assert len(re.findall(r"hashpartitioning\(user_id#\w+, \d+\)", plan)) == 1


@pytest.mark.parametrize(
    "query", [steps.collaborative_scores_in_scope, steps.content_scores_in_scope]
)
def test_unranked_scores_avoid_global_sort_and_window(spark, small_dir, query):
    plan = get_query_plan(query(spark, small_dir))
    assert "rangepartitioning" not in plan and "Window" not in plan


def test_is_broadcastable_depends_on_byte_size_not_row_count(spark):
    def make_df(value_expr):
        return spark.range(100).selectExpr("id", f"{value_expr} AS value")

    assert is_broadcastable(make_df("id"), 100) and is_broadcastable(
        make_df("map('a', array(repeat('x', 1000)))"), 100
    )
    assert not is_broadcastable(make_df("id"), 10**6) and not is_broadcastable(
        make_df("map('a', array(repeat('x', 1000000)))"), 100
    )


def test_candidate_generation_broadcasts_offered_movies(spark, small_dir):
    plan = get_query_plan(steps.unseen_candidates(spark, small_dir))
    assert re.search(r"BroadcastHashJoin.*\nLeft keys \[1\]: \[bundle", plan)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (lambda df: find_connected_components(df.drop("tag")), ["component_id"]),
        (lambda df: find_k_core(df, min_movies=1, min_users=2), ["movie_id"]),
        (lambda df: find_similar_by_audience(RatingSet.of(df)), ["movie_id"]),
        (movie_tag_vectors, ["tag", "movie_id"]),
    ],
    ids=["components", "core", "audiences", "tags"],
)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    spark, monkeypatch, job, keys
):
    session = spark.newSession()
    plans = []
    original_save = scratch.save_table
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.screenpick.broadcast_bytes", "-1")
    for name, value in {
        "coalescePartitions.enabled": "false",
        "advisoryPartitionSizeInBytes": "1k",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(f"spark.sql.adaptive.{name}", value)

    def execute_and_record_plan(df):
        df.toArrow()
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        scratch,
        "save_table",
        lambda df, path: original_save(execute_and_record_plan(df), path),
    )
    hot_key_expr = "stack(2, 0L, string(id), id + 1, 'common') AS (movie_id, tag)"
    execute_and_record_plan(
        job(session.range(4_000).selectExpr("id AS user_id", hot_key_expr))
    )
    assert set(keys) <= set(re.findall(r"Join\(skew=true\) \[(\w+)#", "".join(plans)))
