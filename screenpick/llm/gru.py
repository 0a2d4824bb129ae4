"""The arithmetic of a gated recurrent language model with a class-factored softmax, for use inside tasks.

Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``, and its probability is that of
the class times that of the member within it. Symbol 0 ends a document; as an input it clears the state.
Many *lanes* of text advance together. States lie as features by lanes, which keeps every gate contiguous.
"""

from math import prod
from typing import NamedTuple, Self

import numpy as np

END = 0

_WINDOW_STEPS = 16
# No power of two, whose strides would make the rows of a window evict each other from the cache.
_WINDOW_TOKENS = 7200


class NetworkLayout(NamedTuple):
    n_hidden: int = 16
    n_classes: int = 64
    class_size: int = 64

    @property
    def n_symbols(self) -> int:
        return self.n_classes * self.class_size


class _ForwardCache(NamedTuple):
    """What a window's forward pass leaves for the backward one, step by step."""

    continuing: np.ndarray
    embedded: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class GRUNetwork:
    """Named views of one flat vector of weights. The last column of an output layer is its bias."""

    def __init__(
        self, layout: NetworkLayout, weights: np.ndarray | None = None
    ) -> None:
        h, c, k = self.layout = layout
        shapes = [
            (c * k, h),
            (3 * h, h),
            (3 * h, h),
            (3 * h, 1),
            (c, h + 1),
            (c, k, h + 1),
        ]
        ends = np.cumsum([prod(shape) for shape in shapes])
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        views = (
            part.reshape(shape)
            for part, shape in zip(
                np.split(self.weights, ends[:-1]), shapes, strict=True
            )
        )
        (
            self.embedding,
            self.input,
            self.recurrent,
            self.bias,
            self.classes,
            self.members,
        ) = views

    @classmethod
    def untrained(cls, layout: NetworkLayout, frequencies: np.ndarray) -> Self:
        """A network that predicts each symbol by its frequency, whatever came before."""
        network = cls(layout)
        random = np.random.default_rng(0)
        for matrix, spread in (
            (network.embedding, 0.1),
            (network.input, 0.2),
            (network.recurrent, 0.1),
        ):
            matrix[:] = random.normal(0, spread, matrix.shape)
        # Update gates start with memories from one token to about a hundred.
        network.bias[: layout.n_hidden, 0] = np.linspace(0.5, -2.3, layout.n_hidden)
        by_class = np.maximum(frequencies, 1e-6).reshape(layout.n_classes, -1)
        network.classes[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        network.members[:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def train(
        self, symbols: np.ndarray, n_epochs: int, n_lanes: int, learning_rate: float
    ) -> None:
        """Learn from consecutive documents by RMSProp. State passes from window to window; gradients do not."""
        n_windows = -(-len(symbols) // (n_lanes * _WINDOW_STEPS))
        # The last lane is filled up with the first documents.
        stream = np.resize(symbols, n_lanes * n_windows * _WINDOW_STEPS)
        inputs, targets = (
            each.reshape(n_lanes, n_windows, -1)
            for each in (np.append(END, stream[:-1]), stream)
        )
        state = np.zeros((self.layout.n_hidden, n_lanes), np.float32)
        squares = np.zeros_like(self.weights)
        for update in range(n_epochs * n_windows):
            window = update % n_windows
            state, gradient = self.gradient(
                inputs[:, window].T, targets[:, window].T, state * (window > 0)
            )
            squares += (gradient * gradient - squares) * max(0.01, 1 / (update + 1))
            gradient /= np.sqrt(squares) + 0.05
            self.weights -= gradient * (
                learning_rate * (1 - update / (n_epochs * n_windows))
            )

    def log_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log of each document's probability. Each has a lane, whose state lasts to its end."""
        order = np.argsort(-np.diff(bounds), kind="stable")
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        state = np.zeros((self.layout.n_hidden, len(order)), self.weights.dtype)
        totals = np.zeros(len(order))
        done = 0
        while n_lanes := np.count_nonzero(lengths > done):
            steps = np.arange(
                done, min(done + _WINDOW_TOKENS // n_lanes + 1, lengths[0])
            )[:, None]
            places = starts[:n_lanes] + np.minimum(steps, lengths[:n_lanes] - 1)
            after = self._forward(symbols[places - 1], state[:, :n_lanes]).after
            log_chances = self._predict(after, symbols[places])[0].reshape(places.shape)
            totals[order[:n_lanes]] += log_chances.sum(
                axis=0, dtype=np.float64, where=steps < lengths[:n_lanes]
            )
            state, done = after[-1], done + len(steps)
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The state after a window of steps by lanes, and the gradient of its negative log-likelihood."""
        h = self.layout.n_hidden
        slopes = GRUNetwork(self.layout, np.zeros_like(self.weights))
        trace = self._forward(inputs, state)
        d_after = self._predict(trace.after, targets, slopes)[1].reshape(
            h, *inputs.shape
        )
        d_embedded = np.empty_like(d_after)
        d_gates = np.empty_like(trace.gates[0])
        d_state = np.zeros_like(state)
        d_update, d_reset, d_proposal = d_gates.reshape(3, h, -1)
        for step in reversed(range(len(inputs))):
            update, reset, proposal = trace.gates[step].reshape(3, h, -1)
            d_state += d_after[:, step]
            taken = d_state * update
            d_state -= taken
            np.multiply(taken, 1 - proposal * proposal, out=d_proposal)
            np.multiply(
                d_state * update, 2 * (proposal - trace.before[step]), out=d_update
            )
            np.multiply(d_proposal * trace.recalled[step], 2 - 2 * reset, out=d_reset)
            slopes.input += d_gates @ trace.embedded[step]
            slopes.bias += d_gates.sum(axis=1, keepdims=True)
            d_embedded[:, step] = self.input.T @ d_gates
            d_proposal *= reset
            slopes.recurrent += d_gates @ trace.before[step].T
            d_state += self.recurrent.T @ d_gates
            d_state *= trace.continuing[step]
        seen = inputs.ravel().astype(np.intp)
        for feature, d_feature in enumerate(d_embedded):
            slopes.embedding[:, feature] = np.bincount(
                seen, d_feature.ravel(), self.layout.n_symbols
            )
        return trace.after[-1], slopes.weights

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        """A gate is ``(1 + tanh(x)) / 2``, the logistic function of ``2x``."""
        h = self.layout.n_hidden
        embedded = self.embedding.take(inputs, axis=0)
        gates = self.input @ embedded.transpose(0, 2, 1)
        gates += self.bias
        before, recalled, after = np.empty((3, len(inputs), *state.shape), state.dtype)
        continuing = (inputs != END).astype(state.dtype)
        for step in range(len(inputs)):
            state = np.multiply(state, continuing[step], out=before[step])
            mixed = self.recurrent @ state
            both = gates[step, : 2 * h]
            proposal = gates[step, 2 * h :]
            both += mixed[: 2 * h]
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            proposal += np.multiply(both[h:], mixed[2 * h :], out=recalled[step])
            np.tanh(proposal, out=proposal)
            state = np.add(state, both[:h] * (proposal - state), out=after[step])
        return _ForwardCache(continuing, embedded, before, recalled, gates, after)

    def _predict(
        self, after: np.ndarray, targets: np.ndarray, slopes: Self | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Each target's log-probability. With ``slopes``, also fill in the output layers' and give the states'."""
        states = np.ones((targets.size, self.layout.n_hidden + 1), after.dtype)
        states.reshape(*targets.shape, -1)[:, :, :-1] = after.transpose(0, 2, 1)
        target_class, member = np.divmod(targets.ravel(), self.layout.class_size)
        order = np.argsort(target_class, kind="stable")
        ends = np.cumsum(np.bincount(target_class)).tolist()
        spans = [
            (c, slice(a, b))
            for c, (a, b) in enumerate(zip([0, *ends], ends, strict=False))
            if b > a
        ]
        grouped = states.take(order, axis=0)
        by_class = self.classes @ states.T
        by_member = np.empty((self.layout.class_size, targets.size), after.dtype)
        for c, span in spans:
            np.matmul(self.members[c], grouped[span].T, out=by_member[:, span])
        log_chances = _softmax(by_class, target_class, slopes is not None)
        log_chances[order] += _softmax(by_member, member[order], slopes is not None)
        if slopes is None:
            return log_chances, None

        np.matmul(by_class, states, out=slopes.classes)
        d_states = by_class.T @ self.classes[:, :-1]
        back = np.empty_like(order)
        d_grouped = np.empty_like(d_states)
        for c, span in spans:
            errors = by_member[:, span]
            np.matmul(errors, grouped[span], out=slopes.members[c])
            np.matmul(errors.T, self.members[c, :, :-1], out=d_grouped[span])
        back[order] = np.arange(len(order))
        d_states += d_grouped.take(back, axis=0)
        return log_chances, np.ascontiguousarray(d_states.T)


def _softmax(
    logits: np.ndarray, targets: np.ndarray, leave_gradient: bool
) -> np.ndarray:
    """The log-probability of each column's target. ``logits`` is overwritten, with the loss's gradient if asked."""
    chosen = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    flat = logits.reshape(-1)
    logits -= logits.max(axis=0)
    log_chances = flat[chosen]
    totals = np.exp(logits, out=logits).sum(axis=0)
    if leave_gradient:
        logits *= 1 / totals
        flat[chosen] -= 1
    return log_chances - np.log(totals)
