"""Queries that analyse the structure of the rating graph."""

from pyspark.sql import DataFrame, SparkSession

from screenpick.operators import graph
from screenpick.operators.ratings import RatingSet
from screenpick.queries.inputs import load_current_ratings, load_pairs


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the rating graph, in which every user and movie has at least five ratings."""
    return graph.find_k_core(load_current_ratings(spark, data_dir).drop("ts"))


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the user-movie graph. Co-occurrence cannot recommend across components."""
    return graph.find_connected_components(load_pairs(spark, data_dir))


def movie_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the co-occurrence graph."""
    return graph.compute_pagerank(RatingSet.of(load_pairs(spark, data_dir)))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies with a shared audience using label propagation."""
    return graph.detect_movie_communities(RatingSet.of(load_pairs(spark, data_dir)))
