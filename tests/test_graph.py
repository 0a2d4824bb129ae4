"""Test graph algorithms that iterate to convergence against brute-force implementations."""

from collections import Counter

import pytest

from screenpick.operators.graph import find_k_core
from screenpick.queries import graphs
from tests.support import histories, rows, write_tables


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory):
    """Write ratings forming two chains of 150 movies with permuted IDs, where each user links one movie to the next."""
    edges = [
        (user, movie * 77 % 307)
        for user in range(300)
        if user != 150
        for movie in (user, user + 1)
    ]
    return write_tables(
        tmp_path_factory.mktemp("chain"), ratings=[(*edge, 3.0, None) for edge in edges]
    )


@pytest.mark.parametrize("data", ["odd_dir", "chain_dir"])
def test_connected_components_match_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    components = []
    for user, movies in histories(data_dir).items():
        nodes = {("user", user), *(("movie", movie) for movie in movies)}
        overlapping = [component for component in components if component & nodes]
        components = [
            component for component in components if not component & nodes
        ] + [nodes.union(*overlapping)]
    expected = []
    for component in components:
        node_counts = Counter(node_type for node_type, _ in component)
        expected += [
            (*node, min(component)[1], node_counts["user"], node_counts["movie"])
            for node in component
        ]
    assert len(components) > 1
    assert rows(graphs.rating_graph_components(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("data", ["odd_dir", "small_dir"])
def test_k_core_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    core, previous_core = [
        (user, *movie_rating)
        for user, movies in histories(data_dir).items()
        for movie_rating in movies.items()
    ], None
    while core != previous_core:
        user_degrees, movie_degrees = Counter(row[0] for row in core), Counter(
            row[1] for row in core
        )
        core, previous_core = [
            row
            for row in core
            if user_degrees[row[0]] >= 5 and movie_degrees[row[1]] >= 5
        ], core
    assert rows(graphs.dense_rating_core(spark, data_dir)) == sorted(core)


def test_k_core_pruning_cascades_along_chain(spark):
    core_edges = [(user, movie) for user in (0, 1) for movie in (0, 1)]
    chain_edges = [(user, movie) for user in range(2, 8) for movie in (user - 1, user)]
    ratings = spark.createDataFrame(
        core_edges + chain_edges, "user_id bigint, movie_id bigint"
    )
    assert rows(find_k_core(ratings, min_movies=2, min_users=2)) == core_edges
