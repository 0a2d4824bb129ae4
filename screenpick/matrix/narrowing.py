"""Exact candidate pruning for dense models with few features, such as genres or latent factors.

Each strategy is built once per tile for top-``k`` lists. Calling it with a step of rows returns the indices of the
candidates that need scoring. ``width`` estimates how many there are.
"""

import numpy as np

from screenpick.matrix.tile import TileStep, Tile

# The ``_FIRST_LISTS * k`` columns with the largest norms set the score threshold.
# Steps are sized for ``_USUAL_EXCESS`` times that many columns.
_FIRST_LISTS, _USUAL_EXCESS = 12, 8

# Scores that differ by less than this may still tie.
_TIE_TOLERANCE = 1e-6


class DuplicateColumnPruning:
    """Prune candidates with identical columns. They tie and the lowest ids win, so only a few per group are needed."""

    def __init__(self, tile: Tile, k: int):
        columns = np.vstack([product.model.cells for product in tile.products.values()])
        self.k = k
        self.kind = np.unique(columns, axis=1, return_inverse=True)[1].ravel()
        order = np.argsort(self.kind, kind="stable")
        self.place = np.empty_like(self.kind)
        self.place[order] = np.arange(len(order)) - np.searchsorted(
            self.kind[order], self.kind[order]
        )
        self.width = np.count_nonzero(self.place < k)

    def __call__(self, step: TileStep) -> np.ndarray:
        n_marked = np.bincount(
            self.kind[step.marked.any(axis=0)], minlength=len(self.kind)
        )
        return np.flatnonzero(self.place < self.k + n_marked[self.kind])


class NormPruning:
    """Prune candidates ranked by a single dot product, which is at most the row norm times the column norm.

    The columns with the largest norms are scored first. Columns whose norm is too small to reach the k-th highest
    of those scores are skipped.
    """

    def __init__(self, tile: Tile, k: int):
        (self.product,) = tile.products.values()
        self.k, self.lengths = k, np.linalg.norm(self.product.model.cells, axis=0)
        self.longest = np.argsort(-self.lengths)[: _FIRST_LISTS * k]
        self.width = _USUAL_EXCESS * len(self.longest)

    def __call__(self, step: TileStep) -> np.ndarray:
        (scores,) = step.scores(self.longest).values()
        scores = np.pad(
            np.where(step.marked[:, self.longest], 0, scores), [(0, 0), (0, self.k)]
        )
        thresholds = np.partition(scores, -self.k)[:, -self.k] - _TIE_TOLERANCE
        entries = self.product.entries.between(step.start, step.start + len(thresholds))
        row_norms = np.sqrt(
            np.bincount(entries.rows, entries.weights[0] ** 2, len(thresholds))
        )
        min_norm = np.fmin.reduce(
            thresholds / np.maximum(row_norms, _TIE_TOLERANCE),
            initial=self.lengths.max(),
        )
        return np.flatnonzero(self.lengths >= min_norm)
