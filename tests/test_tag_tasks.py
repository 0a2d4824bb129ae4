"""The number of tasks that aggregate tag profiles scales with the number of ratings."""

from screenpick.operators import tags
from screenpick.operators.ratings import RatingSet


def test_tag_profile_partition_sizes_are_bounded(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.screenpick.task_rows", 2_000)
    monkeypatch.setattr(
        tags, "rank_positive", lambda signals, *_, **__: signals[0].entries
    )
    ratings = session.range(1_000).selectExpr(
        "id div 2 AS user_id", "id % 10 AS movie_id", "4D AS rating"
    )
    movie_tags = session.range(100).selectExpr(
        "1L AS user_id", "id % 10 AS movie_id", "string(id) AS tag"
    )
    profiles = tags.recommend_by_tags(movie_tags, RatingSet.of(ratings))
    partition_sizes = (
        profiles.selectExpr("spark_partition_id()")
        .toArrow()[0]
        .value_counts()
        .field("counts")
        .to_pylist()
    )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 3_000
