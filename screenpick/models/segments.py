"""Clustering users by the direction of their genre profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, unwrap_udt
from pyspark.sql.types import StructType

from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.operators.numbering import with_row_number
from screenpick.operators.profiles import (
    build_movie_vectors,
    normalize_profiles,
    build_user_profiles,
)
from screenpick.settings import UNTIL_CONVERGED
from screenpick.sources.scratch import materialize, scratch_path


def cluster_users_by_taste(
    ratings: DataFrame,
    movies: DataFrame,
    n_segments: int = 12,
    tolerance: float = 0.01,
    seed: int = 1,
) -> DataFrame:
    """``(user_id, segment, distance)``: k-means on unit profiles, and how far each is from its segment's mean.

    It runs until no centre moves by more than ``tolerance``.
    """
    points = _build_unit_features(ratings, movies)
    if points.isEmpty():
        return points.selectExpr("user_id", "0 AS segment", "0D AS distance")

    k_means = KMeans(
        k=n_segments,
        maxIter=UNTIL_CONVERGED,
        tol=tolerance,
        seed=seed,
        predictionCol="segment",
    )
    members = materialize(
        k_means.fit(points)
        .transform(points)
        .withColumn("features", unwrap_udt("features"))
    )
    entries = members.selectExpr(
        "*", "inline(arrays_zip(features.indices, features.values)) AS (axis, value)"
    )
    sums = entries.groupBy("segment", "axis").agg(F.sum("value").alias("total"))
    sizes = members.groupBy("segment").count()
    means = prepare_skew_join_lookup(
        sums.join(broadcast(sizes), "segment").selectExpr(
            "segment", "axis", "total / count AS mean"
        )
    )
    lengths = means.groupBy("segment").agg(
        expr("sum(mean * mean) AS squares"), expr("count(*) AS n_axes")
    )
    # On the axes that a user lacks, the distance is the mean's own length.
    elsewhere = "if(count(*) = n_axes, 0, greatest(squares - sum(mean * mean), 0))"
    return (
        entries.join(means, ["segment", "axis"])
        .join(broadcast(lengths), "segment")
        .groupBy("user_id", "segment", "squares", "n_axes")
        .agg(expr(f"sqrt(sum(pow(value - mean, 2)) + {elsewhere}) AS distance"))
        .select("user_id", "segment", "distance")
    )


def _build_unit_features(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(user_id, features)`` with sparse vectors, so that the catalogue may have any number of genre tokens."""
    vectors = build_movie_vectors(movies)
    axes = with_row_number(
        vectors.select("genre").distinct(), ["genre"], "axis", first=0
    )
    by_axis = prepare_skew_join_lookup(
        vectors.join(axes, "genre").selectExpr(
            "movie_id", "int(axis) AS genre", "weight"
        )
    )
    entries = expr("sort_array(collect_list(struct(genre, affinity))) AS entries")
    sparse = f"struct(0Y AS type, {axes.count()} AS size, entries.genre AS indices, entries.affinity AS values)"
    points = (
        normalize_profiles(build_user_profiles(ratings, by_axis))
        .groupBy("user_id")
        .agg(entries)
    )

    # No function builds a sparse vector, but Parquet that has a vector's fields can be read as one.
    path = scratch_path(ratings.sparkSession, "points")
    points.selectExpr("user_id", f"{sparse} AS features").write.parquet(path)
    schema = StructType().add("user_id", "long").add("features", VectorUDT())
    return ratings.sparkSession.read.schema(schema).parquet(path)
