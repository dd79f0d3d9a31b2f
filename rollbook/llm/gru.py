"""A NumPy implementation of a gated recurrent unit (GRU) network over a small symbol vocabulary.

The output is a class-factored softmax (Goodman, ICASSP 2001): the network predicts a symbol's
class, then the symbol within that class. Classes are contiguous, equally sized ranges of symbol IDs.

Sequences are processed in batches. Arrays are laid out as (step, unit, batch).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Start-of-document input, used to predict the first symbol. It indexes the last embedding row.
_START = -1
_MAX_GRADIENT_NORM = 1.0


class Weights(NamedTuple):
    """Network parameters. Biases, where present, are the last entry of the input or hidden axis.

    Attributes:
        embedding: Embedding matrix (symbol, unit), with an extra start-of-document row.
        feed: Input weights (gate unit, input unit) for the update gate, reset gate and candidate.
        recur: Recurrent weights (gate unit, hidden unit).
        classes: Class softmax weights (class, hidden unit).
        members: Within-class softmax weights (class, index in class, hidden unit).
    """

    embedding: np.ndarray
    feed: np.ndarray
    recur: np.ndarray
    classes: np.ndarray
    members: np.ndarray

    def flat(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.concatenate([param.ravel() for param in self])

    def over(self, vector: np.ndarray) -> Weights:
        """Unflatten a vector into views with the same shapes as these weights."""
        chunks = np.split(vector, np.cumsum([param.size for param in self[:-1]]))
        return Weights(
            *(chunk.reshape(param.shape) for chunk, param in zip(chunks, self))
        )


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for backpropagation."""

    fed: np.ndarray
    gates: np.ndarray
    recurred: np.ndarray
    before: np.ndarray
    states: np.ndarray


def init_weights(priors: np.ndarray, units: int, seed: int = 0) -> Weights:
    """Initialize a network to predict positive, unnormalized ``priors`` (class, index in class)."""
    rng = np.random.default_rng(seed)
    classes = np.zeros((len(priors), units + 1))
    members = np.zeros((*priors.shape, units + 1))
    classes[:, -1] = np.log(priors.sum(axis=1) / priors.sum())
    members[..., -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
    feed = rng.normal(0, units**-0.5, (3 * units, units + 1))
    # Stagger the update gate biases so initial memory spans range from two to tens of words.
    feed[:, -1] = np.append(np.linspace(0, 3, units), np.zeros(2 * units))
    embedding = rng.normal(0, 0.1, (priors.size + 1, units))
    recur = rng.normal(0, 0.5 * units**-0.5, (3 * units, units))
    params = (embedding, feed, recur, classes, members)
    return Weights(*(param.astype(np.float32) for param in params))


def log_likelihoods(
    weights: Weights,
    symbols: np.ndarray,
    bounds: np.ndarray,
    batch_size: int = 256,
    window_symbols: int = 4096,
) -> np.ndarray:
    """Return the natural log-probability of each complete document.

    Documents are batched by length and processed in windows of about ``window_symbols`` symbols.
    Hidden states carry over between windows, so neither batch nor window size affects the result.
    """
    lengths = np.diff(bounds)
    totals = np.zeros(len(lengths))
    longest_first = np.argsort(-lengths, kind="stable")
    for offset in range(0, len(lengths), batch_size):
        docs = longest_first[offset : offset + batch_size]
        start = 0
        state = _zero_state(weights, len(docs))
        while len(docs := docs[lengths[docs] > start]):
            stop = min(start + max(1, window_symbols // len(docs)), lengths[docs[0]])
            steps = np.arange(start, stop)[:, None]
            positions = np.minimum(bounds[docs] + steps, len(symbols) - 1)
            inputs = np.where(steps > 0, symbols[positions - 1], _START)
            states = _forward(weights, inputs, state[:, : len(docs)]).states
            log_probs = _HierarchicalSoftmax(
                weights, states, symbols[positions]
            ).log_probabilities()
            totals[docs] += log_probs.sum(
                axis=0, where=steps < lengths[docs], dtype=np.float64
            )
            state, start = states[-1], stop
    return totals


def compute_gradient(
    weights: Weights, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return a window's summed-loss gradient, truncated at its start, and its final state."""
    cache = _forward(weights, inputs, state)
    d_classes, d_members, d_states = _HierarchicalSoftmax(
        weights, cache.states, targets
    ).gradients()
    d_weights = Weights(
        *_backward(weights, inputs, cache, d_states), d_classes, d_members
    )
    return d_weights, cache.states[-1]


class Trainer:
    """Trains a copy of the weights using truncated backpropagation through time and Adam."""

    def __init__(
        self, weights: Weights, learning_rate: float, window: int, max_batch_size: int
    ) -> None:
        self.vector = weights.flat()
        self.weights = weights.over(self.vector)
        self.rate = learning_rate
        self.window = window
        self.max_lanes = max_batch_size
        self._mean, self._square = np.zeros_like(self.vector), np.zeros_like(
            self.vector
        )
        self._updates = 0

    def learn(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into equal-length sequences."""
        inputs = np.roll(symbols, 1)
        inputs[bounds[:-1]] = _START
        # Reduce the batch size for small inputs so they still yield a hundred or so updates.
        batch_size = int(
            np.clip(len(symbols) // (128 * self.window), 1, self.max_lanes)
        )
        shape = (batch_size, -(-len(symbols) // batch_size))
        inputs = np.resize(inputs, shape).T.copy()
        targets = np.resize(symbols, shape).T.copy()
        state = _zero_state(self.weights, batch_size)
        for start in range(0, len(inputs), self.window):
            window = slice(start, start + self.window)
            gradient, state = compute_gradient(
                self.weights, inputs[window], targets[window], state
            )
            self._update(gradient.flat(), batch_size * self.window)

    def _update(self, gradient: np.ndarray, n_symbols: int) -> None:
        gradient /= max(n_symbols, float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM)
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        # The large epsilon prevents one occurrence of a rare symbol from causing a large update.
        self.vector -= (
            self.rate
            * bias_correction
            * self._mean
            / (np.sqrt(self._square) + 0.25 / n_symbols)
        )


def _zero_state(weights: Weights, batch_size: int) -> np.ndarray:
    return np.zeros((weights.recur.shape[1], batch_size), weights.recur.dtype)


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
    (steps, batch_size), units = inputs.shape, len(state)
    embedded = np.ones((steps, units + 1, batch_size), state.dtype)
    embedded[:, :-1] = weights.embedding.take(inputs, axis=0).transpose(0, 2, 1)
    gates = weights.feed @ embedded
    hidden_projs = np.empty_like(gates)
    prev_states, states = np.empty((2, steps, units, batch_size), state.dtype)
    state_masks = (inputs != _START).astype(state.dtype)
    for mask, gate, hidden_proj, h_prev, h_next in zip(
        state_masks, gates, hidden_projs, prev_states, states
    ):
        np.matmul(weights.recur, np.multiply(state, mask, out=h_prev), out=hidden_proj)
        sigmoid_gates = gate[: 2 * units]
        candidate = gate[2 * units :]
        sigmoid_gates += hidden_proj[: 2 * units]
        # Compute the sigmoid via tanh to avoid overflow.
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[units:] * hidden_proj[2 * units :]
        np.tanh(candidate, out=candidate)
        state = np.subtract(h_prev, candidate, out=h_next)
        state *= sigmoid_gates[:units]
        state += candidate
    return _ForwardCache(embedded, gates, hidden_projs, prev_states, states)


def _backward(
    weights: Weights, inputs: np.ndarray, cache: _ForwardCache, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the gradients of the embedding, input and recurrent weights."""
    units = d_states.shape[1]
    update_rows, reset_rows, candidate_rows = (
        slice(n * units, (n + 1) * units) for n in range(3)
    )
    d_gates = np.empty_like(cache.gates)
    d_recur = np.zeros_like(weights.recur)
    state_masks = (inputs != _START).astype(d_states.dtype)
    d_carry = np.zeros_like(d_states[0])
    for step in reversed(range(len(inputs))):
        gate = cache.gates[step]
        d_gate = d_gates[step]
        h_prev = cache.before[step]
        update = gate[update_rows]
        reset = gate[reset_rows]
        candidate = gate[candidate_rows]
        d_state = d_states[step] + d_carry
        d_skip = d_state * update
        d_candidate = d_state - d_skip
        d_preactivation = d_candidate * (1 - candidate * candidate)
        np.multiply(d_candidate * update, h_prev - candidate, out=d_gate[update_rows])
        d_proj = np.multiply(d_preactivation, reset, out=d_gate[candidate_rows])
        np.multiply(
            d_proj * cache.recurred[step, candidate_rows],
            1 - reset,
            out=d_gate[reset_rows],
        )
        d_recur += d_gate @ h_prev.T
        d_carry = (weights.recur.T @ d_gate + d_skip) * state_masks[step]
        # Unlike the hidden state, the input to the candidate bypasses the reset gate.
        d_gate[candidate_rows] = d_preactivation
    d_feed = (d_gates @ cache.fed.transpose(0, 2, 1)).sum(axis=0)
    d_embedded = (
        (weights.feed[:, :-1].T @ d_gates)
        .transpose(1, 0, 2)
        .astype(np.float64, order="C")
    )
    rows = inputs.ravel().astype(np.intp) % len(weights.embedding)
    sums = [
        np.bincount(rows, d_unit.ravel(), len(weights.embedding))
        for d_unit in d_embedded
    ]
    return np.array(sums, d_states.dtype).T, d_feed, d_recur


class _HierarchicalSoftmax:
    """Two-level softmax for a window. Targets are sorted by class to use one matmul per class."""

    def __init__(
        self, weights: Weights, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self.weights, self.shape = weights, targets.shape
        self.order = np.argsort(targets.ravel(), kind="stable")
        self.chosen = np.divmod(targets.ravel()[self.order], weights.members.shape[1])
        features = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        self.seen = features.reshape(targets.size, -1).take(self.order, axis=0)
        member_logits = np.empty((weights.members.shape[1], targets.size), states.dtype)
        for class_id, span in self._parts():
            np.matmul(
                weights.members[class_id], self.seen[span].T, out=member_logits[:, span]
            )
        self.logits = (weights.classes @ self.seen.T, member_logits)
        for logits in self.logits:
            logits -= logits.max(axis=0)

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target, in the same shape as the targets."""
        log_probs = np.zeros(len(self.order), self.seen.dtype)
        for logits, labels in zip(self.logits, self.chosen):
            target_logits = logits[labels, np.arange(len(labels))]
            log_probs[self.order] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return log_probs.reshape(self.shape)

    def gradients(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the summed-loss gradients for the class weights, member weights and states."""
        for d_logits, labels in zip(self.logits, self.chosen):
            np.exp(d_logits, out=d_logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits[labels, np.arange(len(labels))] -= 1
        d_class_logits, d_member_logits = self.logits
        d_members = np.zeros_like(self.weights.members)
        d_features = d_class_logits.T @ self.weights.classes
        for class_id, span in self._parts():
            np.matmul(
                d_member_logits[:, span], self.seen[span], out=d_members[class_id]
            )
            d_features[span] += (
                d_member_logits[:, span].T @ self.weights.members[class_id]
            )
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        d_states = d_features.take(inverse_order, axis=0).reshape(*self.shape, -1)[
            ..., :-1
        ]
        return d_class_logits @ self.seen, d_members, d_states.transpose(0, 2, 1).copy()

    def _parts(self) -> Iterator[tuple[int, slice]]:
        bounds = np.searchsorted(
            self.chosen[0], np.arange(len(self.weights.members) + 1)
        ).tolist()
        return (
            (n, slice(a, b))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        )
