"""Alternating least squares that supports 64-bit ids and avoids skew from popular movies.

MLlib's ALS requires 32-bit ids and gathers all ratings of a movie in one task. Here, ratings are sharded
by user. Each shard solves for its user factors and emits partial normal equations per movie. These are
tree-aggregated and solved, and each shard receives the factors of only the movies it contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from screenpick.functions.numbers import hash_bucket
from screenpick.matrix.blocks import (
    PARTIAL_BLOCK_SCHEMA,
    Block,
    Matrix,
    group_indices_by_key,
    hash_partition,
)
from screenpick.matrix.tiling import TaskLimits, MatrixSize, group_by_tile
from screenpick.operators.joins import broadcast_if_small
from screenpick.operators.ratings import PAIR_KEYS, RatingSet
from screenpick.sources.scratch import IterationCheckpointer, materialize

# Sentinel id for the extra row in each stripe that holds the Gram matrix and loss over all users.
_ALL_USERS = -(2**63)


class Factors(NamedTuple):
    """Latent factors as ``(user_id, user_factors)`` and ``(movie_id, movie_factors)`` DataFrames."""

    users: DataFrame
    movies: DataFrame


@dataclass(frozen=True)
class RatingLoss:
    """Explicit-feedback loss. The first element of each vector is a bias and the rest are latent factors."""

    width: int = 9
    penalty: float = 12.0
    bias_penalty: float = 3.0

    def terms(self, fixed_factors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        """Return one row per rating with the regressors followed by the target, given the fixed side's factors."""
        return np.column_stack(
            [
                np.ones(len(fixed_factors)),
                fixed_factors[:, 1:],
                ratings - fixed_factors[:, 0],
            ]
        )

    def base(self, gram: np.ndarray) -> np.ndarray:
        """Return the matrix added to every system's left-hand side, given the fixed side's full Gram matrix."""
        return np.diag([self.bias_penalty, *[self.penalty] * (len(gram) - 1)])


@dataclass(frozen=True)
class ImplicitLoss:
    """Implicit-feedback loss (Hu, Koren and Volinsky, 2008).

    The target is 1 for rated pairs, which get extra ``confidence`` weight, and 0 for all others.
    """

    width: int = 16
    penalty: float = 15.0
    confidence: float = 10.0

    def terms(self, fixed_factors: np.ndarray, ratings: np.ndarray) -> np.ndarray:
        scale = np.sqrt(self.confidence)
        return np.column_stack(
            [
                fixed_factors * scale,
                np.full(len(ratings), (1 + self.confidence) / scale),
            ]
        )

    def base(self, gram: np.ndarray) -> np.ndarray:
        return gram + self.penalty * np.eye(len(gram))


Loss = RatingLoss | ImplicitLoss


def fit_factors(ratings: RatingSet, loss: Loss, tolerance: float = 0.01) -> Factors:
    """Fit user and movie factors, iterating until the relative decrease in loss is at most ``tolerance``.

    Initialization depends only on the ids, so results are reproducible.
    """
    limits = TaskLimits.of(ratings.frame.sparkSession)
    n_movies = ratings.shape.cols
    n_factors = loss.width
    n_shards = limits.tasks(ratings.shape.cells, max(limits.task_rows // n_factors, 1))
    systems_shape = MatrixSize.dense(n_movies, n_factors * (n_factors + 1))
    n_stripes = limits.tasks(systems_shape.cells, limits.block_cells)
    shard_id = hash_bucket("user_id", n_shards)
    shards = group_by_tile(
        ratings.frame.select(*PAIR_KEYS, "rating"), shard_id, n_shards
    )
    shard_movies = materialize(
        ratings.frame.select(shard_id.alias("shard"), "movie_id").distinct()
    )

    def run_initial_user_step(shard: pa.Table) -> pa.Table:
        return _build_partial_equations(
            shard, _Movies.drawn(shard, n_factors, n_movies), loss, n_stripes
        )

    def run_user_step(shard: pa.Table, factors: pa.Table) -> pa.Table:
        return _build_partial_equations(
            shard, _Movies.of(factors, gram), loss, n_stripes
        )

    def run_movie_step(stripe: Block) -> pa.RecordBatch:
        systems = stripe.to_dense().reshape(-1, n_factors, n_factors + 1)
        factors = _solve_normal_equations(systems[1:], loss.base(systems[0, :, :-1]))
        totals = np.append(factors.T @ factors, systems[0, 0, -1] / n_stripes)
        return pa.record_batch(
            {"movie_id": stripe.row_ids, "movie_factors": [totals, *factors]}
        )

    def compute_user_factors(shard: pa.Table, factors: pa.Table) -> pa.Table:
        user_ids, user_factors, _ = _solve_users(shard, _Movies.of(factors, gram), loss)
        return pa.table({"user_id": user_ids, "user_factors": list(user_factors)})

    checkpointer = IterationCheckpointer()
    partials = shards.applyInArrow(run_initial_user_step, PARTIAL_BLOCK_SCHEMA)
    error = np.inf
    gram = None
    while True:
        systems = Matrix.from_partials(partials, n_shards, n_stripes, systems_shape)
        solved = checkpointer.save(
            systems.each_block(
                run_movie_step, "movie_id bigint, movie_factors array<double>"
            )
        )
        totals = np.zeros(n_factors**2 + 1)
        for stripe in solved.where(col("movie_id") == _ALL_USERS).collect():
            totals += stripe.movie_factors
        # The user loss was computed against the previous iteration's movie factors, so add their regularization term.
        penalty = np.inf if gram is None else np.trace(loss.base(0 * gram) @ gram)
        prev_error, error, gram = (
            error,
            totals[-1] + penalty,
            totals[:-1].reshape(n_factors, n_factors),
        )

        movies = solved.where(col("movie_id") != _ALL_USERS)
        shard_factors = shard_movies.join(
            broadcast_if_small(movies, n_movies, row_bytes=8 * (n_factors + 3)),
            "movie_id",
        )
        cogrouped = shards.cogroup(group_by_tile(shard_factors, col("shard"), n_shards))
        if np.isfinite(prev_error) and prev_error - error <= tolerance * max(
            prev_error, 1
        ):
            users = cogrouped.applyInArrow(
                compute_user_factors, "user_id bigint, user_factors array<double>"
            )
            return Factors(users, movies)
        partials = cogrouped.applyInArrow(run_user_step, PARTIAL_BLOCK_SCHEMA)


class _Movies(NamedTuple):
    """A shard's movie factors, sorted by id, and the Gram matrix over all movies."""

    ids: np.ndarray
    factors: np.ndarray
    outer_sum: np.ndarray

    @classmethod
    def of(cls, movies: pa.Table, gram: np.ndarray) -> "_Movies":
        movies = movies.sort_by("movie_id")
        factors = (
            movies["movie_factors"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(movies), -1)
        )
        return cls(movies["movie_id"].to_numpy(), factors, gram)

    @classmethod
    def drawn(cls, shard: pa.Table, n_factors: int, n_movies: int) -> "_Movies":
        """Initialize small positive random factors seeded by id, with the expected Gram matrix over all movies."""
        ids = np.unique(shard["movie_id"].to_numpy())
        high = n_factors**-0.5
        factors = np.stack(
            [
                np.random.default_rng(seed).uniform(0, high, n_factors)
                for seed in ids.astype(np.uint64)
            ]
        )
        return cls(ids, factors, n_movies * high**2 * (1 / 4 + np.eye(n_factors) / 12))


def _solve_users(
    shard: pa.Table, movies: _Movies, loss: Loss
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a shard's user ids, their least-squares factors and the resulting loss."""
    user_ids, user_idx = np.unique(shard["user_id"].to_numpy(), return_inverse=True)
    movie_factors = movies.factors[
        np.searchsorted(movies.ids, shard["movie_id"].to_numpy())
    ]
    terms = loss.terms(movie_factors, shard["rating"].to_numpy())
    systems = _build_normal_equations(user_idx, terms)
    factors = _solve_normal_equations(systems, loss.base(movies.outer_sum))
    return (
        user_ids,
        factors,
        terms[:, -1] @ terms[:, -1] - np.vdot(systems[:, :, -1], factors),
    )


def _build_partial_equations(
    shard: pa.Table, movies: _Movies, loss: Loss, n_stripes: int
) -> pa.Table:
    """Solve for a shard's user factors and return its partial movie normal equations, one block per stripe."""
    user_ids, factors, error = _solve_users(shard, movies, loss)
    movie_ids, movie_idx = np.unique(shard["movie_id"].to_numpy(), return_inverse=True)
    rater_factors = factors[np.searchsorted(user_ids, shard["user_id"].to_numpy())]
    systems = _build_normal_equations(
        movie_idx, loss.terms(rater_factors, shard["rating"].to_numpy())
    ).reshape(len(movie_ids), -1)
    user_totals = np.column_stack(
        [factors.T @ factors, np.full(loss.width, error)]
    ).ravel()
    blocks = [
        Block.from_dense(
            np.append(_ALL_USERS, movie_ids[mask]),
            np.vstack([user_totals, systems[mask]]),
        ).encode()
        for mask in hash_partition(movie_ids, n_stripes)
        == np.arange(n_stripes)[:, None]
    ]
    return pa.table(
        {
            "part": [shard["tile"][0].as_py()] * n_stripes,
            "stripe": range(n_stripes),
            "block": blocks,
        }
    )


def _build_normal_equations(group_idx: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Build each group's normal equations as an augmented matrix. Groups of equal size are batched together."""
    terms = terms[np.argsort(group_idx)]
    counts = np.bincount(group_idx)
    starts = np.cumsum(counts) - counts
    systems = np.empty((len(counts), terms.shape[1] - 1, terms.shape[1]))
    for count, groups in group_indices_by_key(counts):
        stacked = terms[starts[groups, None] + np.arange(count)]
        systems[groups] = stacked[:, :, :-1].mT @ stacked
    return systems


def _solve_normal_equations(systems: np.ndarray, base: np.ndarray) -> np.ndarray:
    return np.linalg.solve(systems[:, :, :-1] + base, systems[:, :, -1:])[:, :, 0]
