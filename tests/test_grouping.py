"""Test that aggregations on high-cardinality keys run in tasks of bounded size."""

import pytest
from pyspark.sql.functions import spark_partition_id

from screenpick.operators.ratings import current_ratings, rated_pairs
from screenpick.sources.scratch import materialize
from tests.support import get_query_plan, rows

TASK_ROWS = 1_000


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.screenpick.task_rows", TASK_ROWS)
    return session


def make_rating_log(session, user_id_expr):
    columns = (
        f"{user_id_expr} AS user_id",
        "7L AS movie_id",
        "1D + id % 2 AS rating",
        "timestamp_seconds(id) AS ts",
    )
    return materialize(session.range(8_000, numPartitions=2).selectExpr(*columns))


@pytest.mark.parametrize("reduce", [current_ratings, rated_pairs])
def test_large_log_is_repartitioned_before_aggregation(session, reduce):
    deduplicated = reduce(make_rating_log(session, "id div 2"))
    assert (
        "HashAggregate"
        not in get_query_plan(deduplicated).split("\n\n")[0].split("Exchange")[-1]
    )
    partition_sizes = [
        size for _, size in rows(deduplicated.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 4_000 and max(partition_sizes) < TASK_ROWS


@pytest.mark.parametrize("busy", [-1, None])
def test_hot_key_is_aggregated_before_shuffle_and_fully_counted(session, busy):
    current = current_ratings(
        make_rating_log(session, f"if(id < 2000, id div 2, {busy or 'NULL'})"),
        with_count=True,
    )
    assert (
        "HashAggregate"
        in get_query_plan(current).split("\n\n")[0].split("Exchange")[-1]
    )
    actual = rows(current.drop("ts"))
    assert len(actual) == 1_001 and set(actual) == {
        (busy, 7, 2.0, 6_000),
        *((user, 7, 2.0, 2) for user in range(1_000)),
    }
