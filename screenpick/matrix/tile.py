"""Per-task scoring: multiply a shard of rows by the task's slice of the models, in small row batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Literal, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenpick.matrix.blocks import Block, lookup_positions

# Score arrays of shape (rows, candidates), keyed by name. NaN means the score is missing.
Scores = dict[str, np.ndarray]

# Column indices of a subset of a tile's candidates, or None for all candidates.
Cols = np.ndarray | None

# Memory cost of a sparse cell, including its indices and product terms, relative to a dense cell.
SPARSE_CELL_COST = 8

# When every candidate is scored, models up to this size are fastest as dense arrays, regardless of sparsity.
_ALWAYS_DENSE_CELLS = 2**21

# Keep row batches small enough for their scores to fit in the CPU cache.
_DENSE_CELL_THRESHOLD = 32_768
_FEWEST_ROWS, _MOST_ROWS = 8, 128


class SignalSpec(NamedTuple):
    """Signal metadata needed by a scoring task; see :class:`screenpick.matrix.signals.Signal`."""

    scores: list[str]
    marks: bool
    form: Literal["product", "sparse", "constant"]


class TileEntries(NamedTuple):
    """A signal's sorted entries within a tile. ``rows`` holds tile row indices and ``features`` holds feature ids."""

    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls,
        table: pa.Table,
        signal_ids: Sequence[int],
        weight_cols: Sequence[str],
        row_ids: np.ndarray,
    ) -> Self:
        filtered = table.select(["row", "feature", *weight_cols]).filter(
            np.isin(table["signal"].to_numpy(), signal_ids)
        )
        rows, features, *weights = (column.to_numpy() for column in filtered.columns)
        order = np.lexsort((features, rows))
        weights = np.array(weights).reshape(len(weight_cols), len(order))
        return cls(
            np.searchsorted(row_ids, rows[order]), features[order], weights[:, order]
        )

    def between(self, start: int, stop: int) -> Self:
        """Return the entries for rows in ``[start, stop)``, with rows reindexed from 0."""
        span = slice(*np.searchsorted(self.rows, (start, stop)))
        return type(self)(
            self.rows[span] - start, self.features[span], self.weights[:, span]
        )


def expand_ranges(
    ends: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges given by end offset and length, returning each element's range index and position."""
    positions = np.arange(counts.sum()) + np.repeat(ends - counts.cumsum(), counts)
    return np.repeat(np.arange(len(counts)), counts), positions


class DenseModel:
    """Dense feature-by-candidate matrix. Unknown features map to an extra row of zeros."""

    def __init__(self, model: Block, col_ids: np.ndarray):
        self.feature_ids = model.row_ids
        self.col_ids = col_ids
        self.cells = np.zeros((len(model.row_ids) + 1, len(col_ids)))
        self.cells[model.rows, np.searchsorted(col_ids, model.col_ids)[model.cols]] = (
            model.values[0]
        )

    def times(self, entries: TileEntries, n_rows: int, cols: Cols = None) -> np.ndarray:
        """Multiply the entries by the model, returning scores of shape (weights, rows, candidates)."""
        active, feature_idx = np.unique(entries.features, return_inverse=True)
        dense = np.zeros((len(entries.weights), n_rows, len(active)))
        active = lookup_positions(self.feature_ids, active)
        dense[:, entries.rows, feature_idx] = entries.weights
        return dense @ (
            self.cells[active] if cols is None else self.cells[np.ix_(active, cols)]
        )

    def sums(self, entries: TileEntries, row_ids: np.ndarray) -> Iterator[Block]:
        """Yield blocks of nonzero scores for the first weight column, ordered by row and candidate."""
        for start, stop in _split_row_ranges(len(row_ids), len(self.col_ids)):
            scores = self.times(entries.between(start, stop), stop - start)[0]
            rows, cols = np.nonzero(scores != 0)
            yield Block(
                row_ids[start:stop], rows, self.col_ids, cols, scores[None, rows, cols]
            )

    def at(self, features: np.ndarray, cols: np.ndarray) -> np.ndarray:
        return self.cells[lookup_positions(self.feature_ids, features), cols]


class SparseModel:
    """Sparse feature-by-candidate matrix, with stored cells sorted by feature and candidate."""

    def __init__(self, model: Block, col_ids: np.ndarray):
        self.feature_ids = model.row_ids
        self.col_ids = col_ids
        flat_idx = (
            model.rows * len(col_ids)
            + np.searchsorted(col_ids, model.col_ids)[model.cols]
        )
        order = np.argsort(flat_idx)
        self.places = flat_idx[order]
        self.values = model.values[:, order]
        self.cols = self.places % max(len(col_ids), 1)
        self.counts = np.bincount(model.rows, minlength=len(model.row_ids) + 1)
        self.ends = np.cumsum(self.counts)

    def terms(self, entries: TileEntries) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry index and model cell index of each product term."""
        feature_idx = lookup_positions(self.feature_ids, entries.features)
        return expand_ranges(self.ends[feature_idx], self.counts[feature_idx])

    def steps(self, entries: TileEntries, n_rows: int) -> Iterator[tuple[int, int]]:
        """Split the rows into ranges with roughly equal numbers of product terms."""
        n_terms = np.bincount(
            entries.rows,
            self.counts[lookup_positions(self.feature_ids, entries.features)],
            n_rows,
        )
        n_terms = np.maximum(n_terms, _DENSE_CELL_THRESHOLD // _MOST_ROWS)
        batch_ids = (np.cumsum(n_terms) - n_terms) // _DENSE_CELL_THRESHOLD
        return pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), n_rows]
        )

    def times(self, entries: TileEntries, n_rows: int, cols: Cols = None) -> np.ndarray:
        (entry, cell), n_cols = self.terms(entries), len(self.col_ids)
        flat_idx = entries.rows[entry] * n_cols + self.cols[cell]
        terms = entries.weights[:, entry] * self.values[0, cell]
        scores = np.array(
            [np.bincount(flat_idx, products, n_rows * n_cols) for products in terms],
            float,
        )
        return scores.reshape(len(terms), n_rows, n_cols)[
            :, :, slice(None) if cols is None else cols
        ]

    def sums(self, entries: TileEntries, row_ids: np.ndarray) -> Iterator[Block]:
        for start, stop in self.steps(entries, len(row_ids)):
            batch = entries.between(start, stop)
            entry, cell = self.terms(batch)
            if len(cell):
                terms = batch.weights[:1, entry] * self.values[:1, cell]
                yield Block(
                    row_ids[start:stop],
                    batch.rows[entry],
                    self.col_ids,
                    self.cols[cell],
                    terms,
                ).summed()

    def at(self, features: np.ndarray, cols: np.ndarray) -> np.ndarray:
        cell = lookup_positions(
            self.places,
            lookup_positions(self.feature_ids, features) * len(self.col_ids) + cols,
        )
        values = np.zeros(len(cell))
        values[cell >= 0] = self.values[0, cell[cell >= 0]]
        return values


def held(model: Block, col_ids: np.ndarray) -> DenseModel | SparseModel:
    """Build a dense or sparse model, whichever uses less memory."""
    is_dense = len(model.row_ids) * len(col_ids) <= SPARSE_CELL_COST * len(model.rows)
    return (DenseModel if is_dense else SparseModel)(model, col_ids)


def assemble_models(parts: Iterable[tuple[int, Block]], n_models: int) -> list[Block]:
    """Merge ``(model index, block)`` pairs into one block per model."""
    blocks_by_model = [[] for _ in range(n_models)]
    for model_idx, block in parts:
        blocks_by_model[model_idx].append(block)
    return [Block.merge(blocks_by_model.pop(0)) for _ in range(n_models)]


def distinct_row_ids(entries: pa.Table) -> np.ndarray:
    return np.sort(pc.unique(entries["row"]).to_numpy())


class SignalProduct:
    """Scores a single signal within a tile."""

    def __init__(
        self, entries: TileEntries, model: Block, spec: SignalSpec, col_ids: np.ndarray
    ):
        self.role, self.entries = spec, entries
        is_small = len(model.row_ids) * len(col_ids) <= _ALWAYS_DENSE_CELLS
        model_factory = (
            SparseModel if spec.form == "sparse" else DenseModel if is_small else held
        )
        self.model = model_factory(model, col_ids)
        self.unknown = lookup_positions(model.col_ids, col_ids) < 0

    def scores(self, start: int, stop: int, cols: Cols) -> Scores:
        entries = self.entries.between(start, stop)
        if self.role.form == "constant":
            scores = np.empty((len(entries.weights), stop - start, 1))
            scores[:, entries.rows, 0] = entries.weights
        else:
            scores = self.model.times(entries, stop - start, cols)
            scores[:, :, self.unknown if cols is None else self.unknown[cols]] = np.nan
        scores[:, np.bincount(entries.rows, minlength=stop - start) == 0] = np.nan
        return dict(zip(self.role.scores, scores, strict=True))


class TileStep(NamedTuple):
    """A batch of tile rows beginning at ``start``, scored against the candidates at ``cols``."""

    products: list[SignalProduct]
    start: int
    row_ids: np.ndarray
    col_ids: np.ndarray
    marked: np.ndarray
    cols: Cols = None

    def scores(self, cols: Cols = None) -> Scores:
        """Compute the scores of all signals, using the tile's candidates at ``cols`` if given."""
        cols = self.cols if cols is None else cols
        per_signal = (
            product.scores(self.start, self.start + len(self.row_ids), cols)
            for product in self.products
        )
        return {
            name: score
            for signal_scores in per_signal
            for name, score in signal_scores.items()
        }


class Tile:
    """A tile's entries, with one model per signal. The entries' ``signal`` column indexes into ``specs``."""

    def __init__(
        self, entries: pa.Table, models: Sequence[Block], specs: Sequence[SignalSpec]
    ):
        self.row_ids = distinct_row_ids(entries)
        self.col_ids = np.unique(np.concatenate([model.col_ids for model in models]))
        self.marks = TileEntries.of(
            entries, [i for i, spec in enumerate(specs) if spec.marks], [], self.row_ids
        )
        self.products = {
            i: SignalProduct(
                TileEntries.of(entries, [i], spec.scores, self.row_ids),
                models[i],
                spec,
                self.col_ids,
            )
            for i, spec in enumerate(specs)
            if spec.scores
        }

    def steps(
        self, pruning: Callable[[Self], Callable[[TileStep], np.ndarray]] | None = None
    ) -> Iterator[TileStep]:
        """Yield row batches, optionally pruning candidates with a strategy from :mod:`screenpick.matrix.narrowing`."""
        products = list(self.products.values())
        if not len(self.col_ids):
            return
        pruner = (
            pruning
            and all(isinstance(product.model, DenseModel) for product in products)
            and pruning(self)
        )
        for start, stop in _split_row_ranges(
            len(self.row_ids), pruner.width if pruner else len(self.col_ids)
        ):
            rows = self.row_ids[start:stop]
            marks = self.marks.between(start, stop)
            marked = np.zeros((len(rows), len(self.col_ids)), bool)
            cols = lookup_positions(self.col_ids, marks.features)
            marked[marks.rows[cols >= 0], cols[cols >= 0]] = True
            step = TileStep(products, start, rows, self.col_ids, marked)
            if pruner:
                cols = pruner(step)
                step = step._replace(
                    col_ids=self.col_ids[cols],
                    marked=marked.take(cols, axis=1),
                    cols=cols,
                )
            yield step


def is_marked(block: Block, marks: TileEntries) -> np.ndarray:
    """Return a mask of the cells that appear in ``marks``. ``block`` must be sorted by row and candidate."""
    cols = lookup_positions(block.col_ids, marks.features)
    n_cols = len(block.col_ids)
    positions = lookup_positions(
        block.rows * n_cols + block.cols, (marks.rows * n_cols + cols)[cols >= 0]
    )
    marked = np.zeros(len(block.rows), bool)
    marked[positions[positions >= 0]] = True
    return marked


def tie_margin(decimals: int | None) -> float:
    """Return an upper bound on the difference between scores that tie when rounded to ``decimals``."""
    return 0 if decimals is None else 2 * 10.0**-decimals


def top_k_sparse(
    rows: np.ndarray,
    score: np.ndarray,
    k: int | None,
    decimals: int | None = None,
    tiebreak: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and rank of each row's top ``k`` cells.

    ``rows`` must be sorted in ascending order. Ties remaining after ``tiebreak`` go to the lower index.
    """
    cells = np.arange(len(rows))
    n_rows = rows[-1] + 1 if len(rows) else 0
    if k is not None and len(rows) > (n_buckets := 4 * k) * n_rows:
        # The k-th largest bucket maximum is a lower bound on the k-th best score, so lower cells need no sorting.
        maxima = np.full(n_rows * n_buckets, -np.inf)
        np.maximum.at(maxima, rows * n_buckets + cells % n_buckets, score)
        threshold = np.partition(maxima.reshape(n_rows, n_buckets), -k)[
            :, -k
        ] - tie_margin(decimals)
        cells = np.flatnonzero(score >= threshold[rows])
        rows, score = rows[cells], score[cells]
    if decimals is not None:
        score = np.sign(score) * np.floor(np.abs(score) * 10.0**decimals + 0.5)
    order = np.lexsort(
        (-score, rows) if tiebreak is None else (-tiebreak[cells], -score, rows)
    )
    rank = np.arange(1, len(rows) + 1) - np.searchsorted(rows, np.arange(n_rows))[rows]
    in_top_k = slice(None) if k is None else rank <= k
    return cells[order][in_top_k], rank[in_top_k]


def top_k_dense(
    score: np.ndarray,
    excluded: np.ndarray,
    k: int | None,
    decimals: int | None,
    tiebreak: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, column and rank of each row's top ``k`` cells in a dense array.

    Ties remaining after ``tiebreak`` go to the lower column index.
    """
    masked_scores = np.fmax(score, -np.inf, order="C")
    masked_scores.ravel()[np.flatnonzero(excluded)] = -np.inf
    threshold = -np.finfo(float).max
    if k is not None and k < score.shape[1]:
        kth_score = (
            masked_scores.max(axis=1)
            if k == 1
            else np.partition(masked_scores, -k)[:, -k]
        )
        threshold = np.maximum(kth_score[:, None] - tie_margin(decimals), threshold)
    rows, cols = np.divmod(np.flatnonzero(masked_scores >= threshold), score.shape[1])
    cells, rank = top_k_sparse(
        rows,
        score[rows, cols],
        k,
        decimals,
        None if tiebreak is None else tiebreak[rows, cols],
    )
    return rows[cells], cols[cells], rank


def _split_row_ranges(n_rows: int, n_cols: int) -> Iterator[tuple[int, int]]:
    batch_size = min(
        max(_DENSE_CELL_THRESHOLD // max(n_cols, 1), _FEWEST_ROWS), _MOST_ROWS
    )
    return pairwise([*range(0, n_rows, batch_size), n_rows])
