"""Compare tiled matrix products with dense NumPy results under different tiling configurations."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, spark_partition_id

from screenpick.matrix.blocks import Block, Matrix
from screenpick.matrix.narrowing import NormPruning
from screenpick.matrix.pairs import COUNT, _slice_large_groups, pair_sums
from screenpick.matrix.product import positive_scores, rank_positive
from screenpick.matrix.pruning import top_candidates
from screenpick.matrix.routing import route
from screenpick.matrix.scoring import (
    Ranking,
    explain_marked_scores,
    rank_candidates,
    score_marked,
)
from screenpick.matrix.signals import Signal
from screenpick.matrix.tile import SignalSpec, Tile, top_k_dense, top_k_sparse
from screenpick.matrix.tiling import TaskLimits, MatrixSize
from tests.support import rows

IDS = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture(params=["spark", "tiled"])
def session(request):
    return request.getfixturevalue(request.param)


def sparse(n_rows, n_cols, seed):
    """Generate a mostly zero matrix of small integer values, with a fully populated first row and column."""
    rng = np.random.default_rng(seed)
    nonzero_mask = rng.random((n_rows, n_cols)) < 0.15
    nonzero_mask[0], nonzero_mask[:, 0] = True, True
    return rng.integers(1, 4, (n_rows, n_cols)) * nonzero_mask * 1.0


def dense_to_cells(dense):
    return [
        (row, col, dense[row, col].item()) for row, col in np.argwhere(dense).tolist()
    ]


@given(
    st.lists(
        st.tuples(
            IDS | st.integers(0, 2),
            IDS | st.integers(0, 2),
            st.integers(-(2**40), 2**40),
        ),
        min_size=1,
    )
)
def test_block_encoding_and_summing_preserve_exact_ids_and_values(cells):
    expected = {}
    for row, col, value in cells:
        expected[row, col] = expected.get((row, col), 0) + value
    halves = [np.array(half).T for half in (cells[::2], cells[1::2]) if half]
    encoded = pa.array(
        [Block.of(row, col, value.astype(float)).encode() for row, col, value in halves]
    )
    summed = Block.join(encoded).summed().cells()
    assert sorted(zip(*summed, strict=True)) == sorted(
        (*coords, value) for coords, value in expected.items()
    )


@given(
    arrays(
        float,
        (3, 8),
        elements=st.sampled_from(
            [np.nan, -2.0, 0.0, 1.0, 1.0000001, 1.0000004, 1.0000006, 9.0]
        ),
    ),
    arrays(bool, (3, 8)),
    st.sampled_from([1, 3, 8, 20, None]),
)
def test_top_k_dense_rounds_to_six_decimals_and_breaks_ties_by_column(
    scores, skip_mask, k
):
    expected = []
    for row in range(3):
        valid_cols = [
            col
            for col in range(8)
            if not skip_mask[row, col] and not np.isnan(scores[row, col])
        ]
        order = sorted(
            valid_cols, key=lambda col, values=scores[row]: -round(values[col], 6)
        )
        expected += [(row, col, rank) for rank, col in enumerate(order[:k], 1)]
    assert list(zip(*top_k_dense(scores, skip_mask, k, 6), strict=True)) == expected


@given(st.integers(0, 10**13))
def test_task_count_respects_row_limit(n_rows):
    limits = TaskLimits(cores=4_000)
    assert n_rows <= limits.tasks(n_rows) * limits.task_rows


def test_task_limits_are_read_from_session_config(tiled):
    assert TaskLimits.of(tiled).group_slice == 16


def test_pair_sums_match_dense_product(session):
    dense = sparse(120, 45, seed=1)
    members = session.createDataFrame(
        dense_to_cells(dense), "group bigint, id bigint, weight double"
    )
    sums = pair_sums(
        members,
        MatrixSize.of(members, "group", "id"),
        [COUNT, ("weight", None), ("weight", "weight")],
    )
    indicator = (dense > 0) * 1.0
    left_sums = dense.T @ indicator
    product_sums = dense.T @ dense
    expected = [
        (a, b, n, left_sums[a, b], product_sums[a, b])
        for a, b, n in dense_to_cells(indicator.T @ indicator)
    ]
    assert rows(sums.to_cells("a", "b", "n", "one", "two")) == expected


def test_route_targets_only_required_tiles_and_spreads_hot_keys_across_tasks(tiled):
    required_ids = tiled.range(70).selectExpr(
        "int(id) AS tile", "explode(array(0, 0, id)) AS id"
    )
    routed = rows(
        route(tiled.range(100), required_ids, n_tiles=70).select(
            "id", "tile", spark_partition_id()
        )
    )
    assert [row[:2] for row in routed] == sorted(
        {(key, tile) for tile in range(70) for key in (0, tile)}
    )
    assert np.bincount([task for key, _, task in routed if key == 0]).max() <= 12


@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(-9, 9)), max_size=200),
    st.sampled_from([1, 2, 5, None]),
)
def test_top_k_sparse_matches_full_sort(cells, k):
    cells.sort(key=lambda cell: cell[0])
    by_score = sorted(range(len(cells)), key=lambda i: -cells[i][1])
    orders = [[i for i in by_score if cells[i][0] == row] for row in range(3)]
    row, score = np.array(cells, int).reshape(-1, 2).T
    expected = [(i, rank) for order in orders for rank, i in enumerate(order[:k], 1)]
    assert list(zip(*top_k_sparse(row, score * 1.0, k), strict=True)) == expected


def test_large_group_is_split_into_bounded_slices(spark):
    members = spark.range(2_000).selectExpr(
        "0L AS group", "id", "true AS as_row", "true AS as_col", "0 AS piece"
    )
    sliced, n_pairs = _slice_large_groups(members, slice_size=200)
    pair_counts = sliced.groupBy("piece").agg(
        (count_if("as_row") * count_if("as_col")).alias("pairs")
    )
    max_pairs, total_pairs = pair_counts.agg(F.max("pairs"), F.sum("pairs")).first()
    assert total_pairs == n_pairs == 2_000**2
    assert max_pairs < 2 * 200**2


def _make_signals(session, weights, model, marks):
    schema = "row bigint, feature bigint, fit double"
    entries, cells, marked = (
        session.createDataFrame(dense_to_cells(dense), schema)
        for dense in (weights, model, marks)
    )
    return [
        Signal(entries, Matrix.from_cells(cells)),
        Signal(marked, marks=True),
    ], MatrixSize.of(entries, "row", "feature")


@pytest.mark.parametrize("k", [3, None])
def test_ranked_candidates_match_dense_product(session, k):
    weights = sparse(40, 30, seed=2)
    model = sparse(30, 50, seed=3)
    marks = sparse(40, 50, seed=4)
    signals, size = _make_signals(session, weights, model, marks)
    ranked = rank_candidates(
        signals, Ranking([lambda scores: {"score": scores["fit"]}], k), size
    ).drop("rule")
    expected = []
    for row, scores in enumerate(weights @ model):
        order = [
            col for col in np.argsort(-scores, kind="stable") if not marks[row, col]
        ]
        expected += [
            (row, col, scores[col], rank) for rank, col in enumerate(order[:k], 1)
        ]
    if k is None:
        assert [tuple(row) for row in ranked.collect()] == expected
    else:
        assert rows(ranked) == sorted(expected)


def test_marked_scores_match_dense_product(session):
    weights = sparse(40, 30, seed=5)
    model = sparse(30, 50, seed=6)
    marks = sparse(40, 50, seed=7)
    weights[9] = 0
    scores = weights @ model
    expected = [(row, col, scores[row, col]) for row, col, _ in dense_to_cells(marks)]
    assert (
        rows(score_marked(*_make_signals(session, weights, model, marks))) == expected
    )


def best_of(scores, k):
    orders = (
        [col for col in np.argsort(-row, kind="stable") if not np.isnan(row[col])]
        for row in scores
    )
    return [
        (row, col, scores[row, col], n)
        for row, order in enumerate(orders)
        for n, col in enumerate(order[:k], 1)
    ]


@pytest.mark.parametrize("share", [1, 0.1], ids=["dense", "sparse"])
def test_sparse_product_matches_dense_product(session, share):
    weights = sparse(60, 70, seed=1) * np.resize([1, 1, -1], 70)
    marks = sparse(60, 200, seed=3)
    model = sparse(70, 200, seed=2) * (
        np.random.default_rng(4).random((70, 200)) < share
    )
    signals, size = _make_signals(session, weights, model, marks)
    scores = np.where((weights @ model > 0) & (marks == 0), weights @ model, np.nan)
    assert [
        tuple(row) for row in rank_positive(signals, size, None).collect()
    ] == best_of(scores, None)
    assert rows(rank_positive(signals, size, 3)) == sorted(best_of(scores, 3))
    assert rows(positive_scores(signals, size)) == dense_to_cells(np.nan_to_num(scores))


def test_pruned_top_k_matches_dense_product_with_mixed_sign_secondary_signal(tiled):
    rng = np.random.default_rng(1)
    weights = sparse(80, 60, seed=2)
    marks = sparse(80, 150, seed=3)
    model = sparse(60, 150, seed=4) * rng.zipf(1.5, 150).clip(max=50)
    user_features, movie_features = (
        rng.choice([-2.0, -1, 1, 2], shape) for shape in [(80, 3), (3, 150)]
    )
    (primary, marked), size = _make_signals(tiled, weights, model, marks)
    secondary = _make_signals(tiled, user_features, movie_features, marks)[0][0]
    signals = [
        primary,
        marked,
        Signal(secondary.entries.withColumnRenamed("fit", "taste"), secondary.model),
    ]
    rules = [
        lambda scores: {"score": scores["fit"]},
        lambda scores: {"score": scores["fit"] * (scores["taste"] + 4)},
    ]
    dense_scores = {"fit": weights @ model, "taste": user_features @ movie_features}
    top_k_by_rule = (
        best_of(np.where(marks == 0, rule(dense_scores)["score"], np.nan), 4)
        for rule in rules
    )
    expected = sorted(
        (rule_index, *entry)
        for rule_index, entries in enumerate(top_k_by_rule)
        for entry in entries
    )
    assert rows(top_candidates(signals, Ranking(rules, 4), size)) == expected


def test_top_contributions_to_marked_scores_match_elementwise_products(session):
    weights = sparse(40, 30, seed=5)
    model = sparse(30, 50, seed=6)
    marks = sparse(40, 50, seed=7)
    expected = []
    for row, col, _ in dense_to_cells(marks):
        terms = weights[row] * model[:, col]
        expected += [
            (row, col, terms.sum(), *term)
            for _, *term in best_of(np.where(terms, terms, np.nan)[None], 2)
        ]
    assert rows(
        explain_marked_scores(*_make_signals(session, weights, model, marks), k=2)
    ) == sorted(expected)


def test_matrix_times_vectors_matches_dense_product(session):
    dense = sparse(20, 400, seed=1)
    matrix = Matrix.from_cells(
        session.createDataFrame(dense_to_cells(dense)).repartition(3, "_1")
    )
    vector = session.range(0, 400, 2).selectExpr("id", "id / 2", "1")
    products = (
        dense[:, ::2] @ np.column_stack([np.arange(200), np.ones(200)])
    ).tolist()
    assert rows(matrix.times(vector, 200)) == list(
        zip(range(20), products, dense.sum(axis=1), strict=True)
    )


def test_norm_pruning_skips_columns_that_cannot_reach_top_k():
    rng = np.random.default_rng(1)
    users = rng.normal(size=(300, 8))
    movies = rng.normal(size=(8, 5_000)) / np.sqrt(rng.permutation(5_000) + 1)
    signal, (row, feature) = np.zeros(users.size, int), np.divmod(
        np.arange(users.size), 8
    )
    entries = pa.table(
        {"signal": signal, "row": row, "feature": feature, "score": users.ravel()}
    )
    tile = Tile(
        entries,
        [Block.from_dense(np.arange(8), movies)],
        [SignalSpec(["score"], False, "product")],
    )
    steps = list(tile.steps(lambda tile: NormPruning(tile, 10)))
    top_ids = np.concatenate(
        [top_k[2] for step in steps for top_k in Ranking([dict], 10).best_of(step)]
    )
    assert top_ids.tolist() == np.argsort(-users @ movies)[:, :10].ravel().tolist()
    assert max(len(step.col_ids) for step in steps) < 1_000
