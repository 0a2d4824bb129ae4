"""Estimate user and movie rating biases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from screenpick.sources.scratch import IterationCheckpointer


def fit_biases(
    ratings: DataFrame, reg_param: float = 10.0, tolerance: float = 0.004
) -> DataFrame:
    """Fit rating = mean + user bias + movie bias by ridge regression and return ``(kind, node_id, n_ratings, bias)``.

    ``ratings`` should be materialized current ratings. User and movie biases are solved alternately until
    no movie bias changes by more than ``tolerance``. User biases are derived from movie biases, so only
    one row per movie is checkpointed between iterations.
    """
    mean = ratings.selectExpr("coalesce(avg(rating), 0)").first()[0]
    centred = ratings.withColumn("excess", col("rating") - mean)
    user_window = Window.partitionBy("user_id")
    user_bias = F.sum(expr("excess - bias")).over(user_window) / (
        count("*").over(user_window) + reg_param
    )

    def solve_biases(df: DataFrame, keys: list[str], residual: str) -> DataFrame:
        bias = F.sum(expr(residual)) / (count("*") + reg_param)
        return df.groupBy(keys).agg(count("*").alias("n_ratings"), bias.alias("bias"))

    def with_movie_bias(movie_biases: DataFrame) -> DataFrame:
        return centred.join(movie_biases.select("movie_id", "bias"), "movie_id")

    checkpointer = IterationCheckpointer()
    movie_biases = checkpointer.save(solve_biases(centred, ["movie_id"], "excess"))
    while True:
        with_biases = with_movie_bias(movie_biases).withColumns(
            {"user_bias": user_bias, "before": col("bias")}
        )
        movie_biases = checkpointer.save(
            solve_biases(with_biases, ["movie_id", "before"], "excess - user_bias")
        )
        if movie_biases.where(expr("abs(bias - before)") > tolerance).isEmpty():
            break
    user_biases = solve_biases(
        with_movie_bias(movie_biases), ["user_id"], "excess - bias"
    )
    return user_biases.selectExpr(
        "'user' AS kind", "user_id AS node_id", "n_ratings", "bias"
    ).union(movie_biases.selectExpr("'movie'", "movie_id", "n_ratings", "bias"))
