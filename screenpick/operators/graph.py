"""Iterative jobs on the graph of users and movies, and on the graph of movies alone."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, mode, when

from screenpick.functions.ratings import is_like
from screenpick.matrix.blocks import Block, Matrix
from screenpick.operators.collaborative import recommend_from_sparse_model
from screenpick.operators.cooccurrence import build_cooccurrence_matrix
from screenpick.operators.joins import prepare_skew_join_lookup
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.operators.scope import restrict_scope
from screenpick.operators.similarity import find_similar_by_audience
from screenpick.settings import DEFAULT_TOP_K, SIMILARITY_DECIMALS
from screenpick.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

# Plans stay short, and a lost executor costs no more than this many steps.
_CHECKPOINT_INTERVAL = 5


def _iterate(
    state: DataFrame, step: Callable[[DataFrame, int], DataFrame], n_steps: int
) -> DataFrame:
    for number in range(n_steps):
        if number and number % _CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
        state = step(state, number)
    return state


def find_k_core(
    ratings: DataFrame, min_movies: int = 5, min_users: int = 5
) -> DataFrame:
    """The largest part of the current ratings in which every user and every movie has enough of them."""
    passes = IterationCheckpointer()
    core = passes.save(ratings)
    size, before = core.count(), None
    while size != before:
        for key, least in (("user_id", min_movies), ("movie_id", min_users)):
            core = core.join(
                prepare_skew_join_lookup(
                    core.groupBy(key).count().where(col("count") < least)
                ),
                key,
                "left_anti",
            )
        core = passes.save(core)
        size, before = core.count(), size
    return core.select(ratings.columns)


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Every user and movie of the distinct ``pairs``, with the lowest movie id it is connected to.

    Users are contracted away first, by linking each one's movies to the lowest of them.
    """
    pairs = materialize(
        pairs.withColumn(
            "anchor", F.min("movie_id").over(Window.partitionBy("user_id"))
        )
    )
    roots = _contract_to_stars(
        pairs.where("movie_id != anchor")
        .selectExpr("movie_id AS high", "anchor AS low")
        .distinct()
    )
    users = pairs.where("movie_id = anchor").selectExpr(
        "'user' AS kind", "user_id AS node_id", "anchor AS high"
    )
    movies = (
        pairs.select("movie_id")
        .distinct()
        .selectExpr("'movie'", "movie_id", "movie_id")
    )
    nodes = users.union(movies).join(roots, "high", "left")
    nodes = materialize(
        nodes.selectExpr("kind", "node_id", "coalesce(low, high) AS component_id")
    )
    sizes = nodes.groupBy("component_id").agg(
        expr("count_if(kind = 'user') AS n_users"),
        expr("count_if(kind = 'movie') AS n_movies"),
    )
    return nodes.join(prepare_skew_join_lookup(sizes), "component_id").select(
        "kind", "node_id", "component_id", "n_users", "n_movies"
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Rewire ``(high, low)`` edges until every node points straight at the lowest of its component.

    This is the alternation of large and small stars of Kiveris et al. (2014). Chains halve in every
    pass, and no step gathers a node's neighbours.
    """

    def lowest_neighbours(links: DataFrame, node: str) -> DataFrame:
        return prepare_skew_join_lookup(
            links.groupBy(col("high").alias(node)).agg(F.min("low").alias("lowest"))
        )

    def settled(links: DataFrame) -> bool:
        ends = links.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
        tangled = (
            ends.groupBy("node")
            .agg(expr("any(is_high) AND count(*) > 1 AS tangled"))
            .where("tangled")
        )
        return tangled.isEmpty()

    passes = IterationCheckpointer()
    edges = passes.save(edges)
    while True:
        large = edges.join(lowest_neighbours(edges, "low"), "low", "left")
        large = large.selectExpr("high", "coalesce(lowest, low) AS low").distinct()
        small = large.join(lowest_neighbours(large, "high"), "high")
        edges = passes.save(
            small.selectExpr(
                "if(low = lowest, high, low) AS high", "lowest AS low"
            ).distinct()
        )
        if settled(edges):
            return edges


def compute_pagerank(
    ratings: RatingSet, damping: float = 0.85, n_steps: int = 20
) -> DataFrame:
    """Each movie's PageRank (``centrality``) in the graph whose link weights are common raters."""

    def without_loops(block: Block) -> Block:
        movie_a, movie_b, n_users = block.cells()
        return block._replace(values=np.where(movie_a == movie_b, 0, n_users)[None])

    counts = build_cooccurrence_matrix(ratings)
    links = counts.map_blocks(without_loops, counts.shape).materialized()
    totals = links.times(ratings.frame.select("movie_id", lit(0.0)).limit(0), 0)
    nodes, n_movies, n_isolated = materialize_with_metrics(
        totals, "greatest(count(*), 1)", "count_if(total = 0)"
    )

    # Links go both ways, so an isolated movie only ever holds the even share, which needs no job.
    even_shares = [1 / n_movies]
    for _ in range(n_steps):
        even_shares.append(
            (1 - damping + damping * n_isolated * even_shares[-1]) / n_movies
        )

    def step(mass: DataFrame, number: int) -> DataFrame:
        arrived = links.times(
            mass.where("total > 0").selectExpr("row", "centrality / total"), n_movies
        )
        return arrived.withColumn(
            "centrality", col("products")[0] * damping + even_shares[number + 1]
        )

    start = nodes.withColumn("centrality", lit(even_shares[0]))
    return _iterate(start, step, n_steps).selectExpr("row AS movie_id", "centrality")


def recommend_by_random_walk(
    ratings: RatingSet,
    users: DataFrame,
    k: int = DEFAULT_TOP_K,
    *,
    n_links: int = 10,
    n_steps: int = 4,
    restart: float = 0.3,
) -> DataFrame:
    """Lists by where a walk with restarts, begun at a user's liked movies, is likely to stand.

    The walk is linear in its start, so it is run once per movie that any of ``users`` liked, and then
    applied to their likes. Its cost thus stops growing with the number of users.
    """
    share = col("similarity") / F.sum("similarity").over(Window.partitionBy("movie_id"))
    links = materialize(
        find_similar_by_audience(ratings, n_links).select(
            "movie_id", "similar_id", share.alias("share")
        )
    )
    first_mass = when(
        is_like(), 1 / count_if(is_like()).over(Window.partitionBy("user_id"))
    ).otherwise(0.0)
    starts = RatingSet.of(
        restrict_scope(ratings.frame, users).select(
            *PAIR_KEYS, first_mass.alias("rating")
        )
    )
    liked = starts.frame.where("rating > 0").select("movie_id").distinct()
    start = liked.selectExpr("movie_id AS origin", "movie_id", "1D AS mass")
    restarts = start.withColumn("mass", lit(restart))

    def step(mass: DataFrame, _: int) -> DataFrame:
        moved = mass.join(links, "movie_id").select(
            "origin", "similar_id", expr("mass * share") * (1 - restart)
        )
        return (
            restarts.union(moved)
            .groupBy("origin", "movie_id")
            .agg(F.sum("mass").alias("mass"))
        )

    walks = Matrix.from_cells(materialize(_iterate(start, step, n_steps)))
    return recommend_from_sparse_model(starts, walks, k, SIMILARITY_DECIMALS)


def detect_movie_communities(
    ratings: RatingSet, n_links: int = 5, n_steps: int = 10
) -> DataFrame:
    """Group movies by label propagation among their closest neighbours; the lowest label wins a tie."""
    links = find_similar_by_audience(ratings, n_links)
    both_ways = links.selectExpr(
        "stack(2, movie_id, similar_id, similar_id, movie_id) AS (movie_id, listener)"
    )
    own_votes = ratings.frame.selectExpr("movie_id", "movie_id")
    votes = materialize(both_ways.union(own_votes).distinct())

    def step(labels: DataFrame, _: int) -> DataFrame:
        heard = labels.join(votes, "movie_id").groupBy(
            col("listener").alias("movie_id")
        )
        return heard.agg(mode("community_id", deterministic=True).alias("community_id"))

    start = votes.where("movie_id = listener").selectExpr(
        "movie_id", "movie_id AS community_id"
    )
    labels = materialize(_iterate(start, step, n_steps))
    sizes = labels.groupBy("community_id").agg(count("*").alias("n_movies"))
    return labels.join(prepare_skew_join_lookup(sizes), "community_id").select(
        "movie_id", "community_id", "n_movies"
    )
