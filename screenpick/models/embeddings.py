"""Low-dimensional movie embeddings from the leading eigenvectors of the item-item cosine similarity matrix.

The similarity of two movies is their common raters / sqrt(product of their rater counts), with no pairs pruned.
Subspace iteration repeatedly multiplies this matrix by a small set of vectors. Both remain distributed. Only the
vectors' small Gram matrix is collected to the driver, to compute the rotation that keeps them orthonormal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, sqrt

from screenpick.matrix.pairs import pair_sums
from screenpick.operators.cooccurrence import MEMBERSHIP_EXPRS, count_raters
from screenpick.operators.joins import broadcast_if_small
from screenpick.operators.ratings import RatingSet
from screenpick.sources.scratch import IterationCheckpointer, materialize_with_metrics

# Oversampling makes the last requested eigenvectors converge much faster.
_N_OVERSAMPLES = 8

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_NOISE = 1e-6


def movie_embeddings(
    ratings: RatingSet, min_raters: int = 5, n_dims: int = 16, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``(movie_id, n_raters, embedding)``, with a unit vector per movie that has at least ``min_raters`` raters.

    Iteration stops when the relative increase in the sum of the leading eigenvalues is at most ``tolerance``.
    Initialization depends only on the ids, so results are reproducible.
    """
    movies, n_movies = materialize_with_metrics(
        count_raters(ratings.frame).where(col("n_raters") >= min_raters), "count(*)"
    )
    ratings_with_counts = ratings.frame.join(
        broadcast_if_small(movies, n_movies), "movie_id"
    )
    members = ratings_with_counts.selectExpr(
        *MEMBERSHIP_EXPRS, "1 / sqrt(n_raters) AS weight"
    )
    similarity = pair_sums(
        members, ratings.shape, [("weight", "weight")]
    ).materialized()

    n_vectors = n_dims + _N_OVERSAMPLES
    checkpointer = IterationCheckpointer()
    totals = []
    vectors = movies.selectExpr(
        "movie_id", *(f"xxhash64(movie_id, {i}) / {2.0**63}" for i in range(n_vectors))
    )
    # The random initial vectors are not orthonormal, so ignore the first eigenvalue sum.
    while len(totals) < 3 or totals[-1] - totals[-2] > tolerance * totals[-1]:
        products = checkpointer.save(similarity.times(vectors, n_movies))
        squared_eigenvalues, axes = np.linalg.eigh(_inner_products(products, n_vectors))
        eigenvalues = np.sqrt(squared_eigenvalues[::-1].clip(min=0))
        axes = axes[:, ::-1]
        axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(n_vectors)])
        rotation = axes / np.where(
            eigenvalues > _NOISE * eigenvalues[0], eigenvalues, np.inf
        )
        vectors = _apply_rotation(products, rotation)
        totals.append(eigenvalues[:n_dims].sum())

    scaled = _apply_rotation(products, (rotation * np.sqrt(eigenvalues))[:, :n_dims])
    norm = sqrt(sum(col(name) ** 2 for name in scaled.columns[1:]))
    embedding = array(
        *(col(name) / col("length") for name in scaled.columns[1:])
    ).alias("embedding")
    return movies.join(scaled.withColumn("length", norm), "movie_id").select(
        *movies.columns, embedding
    )


def _products_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["products"].flatten().to_numpy().reshape(len(batch), -1)


def _inner_products(products: DataFrame, n_vectors: int) -> np.ndarray:
    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in map(_products_to_numpy, batches):
            yield pa.record_batch(
                {"place": np.arange(n_vectors**2), "term": (rows.T @ rows).ravel()}
            )

    sums = (
        products.mapInArrow(compute_partial_grams, "place bigint, term double")
        .groupBy("place")
        .sum("term")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), n_vectors**2).reshape(
        n_vectors, n_vectors
    )


def _apply_rotation(products: DataFrame, rotation: np.ndarray) -> DataFrame:
    """Multiply each vector by ``rotation``, returning ``movie_id`` and one column per output dimension."""
    axis_cols = [f"axis_{i}" for i in range(rotation.shape[1])]

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["row"], *(rotation.T @ _products_to_numpy(batch).T)],
                ["movie_id", *axis_cols],
            )

    return products.mapInArrow(
        rotate,
        ", ".join(["movie_id bigint", *(f"{name} double" for name in axis_cols)]),
    )
