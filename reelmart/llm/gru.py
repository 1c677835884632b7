"""A GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

Sequences are processed in batches, one window of time steps at a time, using truncated
backpropagation through time: the hidden state carries over between windows, but gradients stop at
the start of each window.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# End-of-sequence marker. As an input, it resets the hidden state for the next sequence.
END_SYMBOL = 0
_PADDING = -1
_BATCH_SIZE = 384
# Short streams use a smaller batch size so that training still makes about this many updates.
_MIN_UPDATES = 160
# Maximum contribution of the hidden state to a logit, which keeps exp() within float32 range.
_LOGIT_RANGE = 64.0


class _Weights(NamedTuple):
    """Matrix views into a flat vector of weights or gradients.

    ``cell`` maps a step's embedding, hidden state and bias input to four blocks: the update gate,
    the reset gate, and the embedding's and hidden state's contributions to the candidate state.
    The output matrices take a hidden state and a bias input.
    """

    embedding: np.ndarray
    cell: np.ndarray
    class_output: np.ndarray
    word_output: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-step inputs and activations. The third block of ``gates`` is the candidate state."""

    continues: np.ndarray
    feeds: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    """A GRU architecture, defined by its sizes. Symbol ``s`` is in class ``s // class_size``."""

    hidden: int = 16
    embedding: int = 15
    classes: int = 32
    class_size: int = 32
    window: int = 16

    def __post_init__(self):
        if not 4 <= self.symbols <= 1 << 15:
            raise ValueError("a network has between 4 and 32,768 symbols")

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return a flat weight vector initialized to predict the unigram distribution."""
        params = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        weights = self._named(params)
        rng = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.cell):
            matrix[:] = rng.normal(0, 0.3 / math.sqrt(matrix.shape[1]), matrix.shape)
        # Spread the update gate biases over time scales from a few words to a paragraph.
        weights.cell[: self.hidden, -1] = np.linspace(-2, 0.5, self.hidden)
        class_freqs = frequencies.reshape(self.classes, self.class_size)
        weights.class_output[:, -1] = np.log(
            class_freqs.sum(axis=1) / class_freqs.sum()
        )
        weights.word_output[..., -1] = np.log(
            class_freqs / class_freqs.sum(axis=1, keepdims=True)
        )
        return params

    def train(
        self, params: np.ndarray, stream: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Return the weights after one Adam epoch, with the learning rate decaying to zero."""
        batch_size = min(_BATCH_SIZE, 1 + len(stream) // (self.window * _MIN_UPDATES))
        padded = np.pad(
            stream, (0, -len(stream) % batch_size), constant_values=_PADDING
        )
        batch = padded.reshape(batch_size, -1)
        params, moment1, moment2 = (
            params.copy(),
            np.zeros_like(params),
            np.zeros_like(params),
        )
        weights = self._named(params)
        state = np.zeros((self.hidden, batch_size), params.dtype)
        n_updates = math.ceil(batch.shape[1] / self.window)
        max_weight = _LOGIT_RANGE / self.hidden
        for step, (inputs, targets) in enumerate(self._windows(batch)):
            gradient, state = self.gradient(params, inputs, targets, state)
            gradient /= max(targets.size, float(np.linalg.norm(gradient)))
            moment1 += 0.1 * (gradient - moment1)
            moment2 += 0.01 * (gradient * gradient - moment2)
            step_size = (
                learning_rate
                * (1 - step / n_updates)
                * math.sqrt(1 - 0.99 ** (step + 1))
            )
            params -= (
                step_size
                * moment1
                / (np.sqrt(moment2) + 0.01 / math.sqrt(targets.size))
            )
            for output in (
                weights.class_output[..., :-1],
                weights.word_output[..., :-1],
            ):
                np.clip(output, -max_weight, max_weight, out=output)
        return params

    def log_likelihoods(
        self, params: np.ndarray, stream: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each sequence, including its ``END_SYMBOL``."""
        weights = self._wired(params)
        rows, starts = _pack_sequences(
            lengths, min(_BATCH_SIZE, -(-lengths.sum() // lengths.max()))
        )
        batch = np.full(
            (rows.max() + 1, (starts + lengths).max()), _PADDING, stream.dtype
        )
        for row, start, sequence in zip(
            rows, starts, np.split(stream, np.cumsum(lengths))
        ):
            batch[row, start : start + len(sequence)] = sequence
        state = np.zeros((self.hidden, len(batch)), params.dtype)
        log_probs = np.zeros(batch.T.shape, params.dtype)
        for window_idx, (inputs, targets) in enumerate(self._windows(batch)):
            states = self._run(weights, inputs, state).states
            softmax = _HierarchicalSoftmax(weights, states, targets)
            state = states[-1, :-1]
            log_probs[window_idx * self.window :].ravel()[
                softmax.cells
            ] = softmax.log_p()
        spans = zip(rows, starts, starts + lengths)
        return np.array(
            [
                log_probs[start:end, row].sum(dtype=np.float64)
                for row, start, end in spans
            ]
        )

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's negative log-likelihood, and its final hidden state."""
        flat_grads = np.zeros_like(params)
        weights = self._wired(params)
        grads = self._named(flat_grads)
        cache = self._run(weights, inputs, state)
        d_states = _HierarchicalSoftmax(weights, cache.states, targets).backwards(grads)
        d_embedded = self._unroll_backwards(weights, grads, cache, d_states)
        symbols = inputs.ravel().astype(np.intp)
        for column, values in enumerate(d_embedded):
            grads.embedding[:, column] = np.bincount(
                symbols, values.ravel(), self.symbols
            )
        self._disconnect(grads.cell)
        return flat_grads, cache.states[-1, :-1]

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (4 * self.hidden, self.embedding + self.hidden + 1),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]

    def _named(self, params: np.ndarray) -> _Weights:
        shapes = self._shapes()
        parts = np.split(params, np.cumsum([math.prod(shape) for shape in shapes]))
        return _Weights(*map(np.reshape, parts, shapes))

    def _wired(self, params: np.ndarray) -> _Weights:
        weights = self._named(params)
        return weights._replace(cell=self._disconnect(weights.cell.copy()))

    def _disconnect(self, cell: np.ndarray) -> np.ndarray:
        """Zero the candidate's cross terms, as the reset gate applies only to its state term."""
        _, _, embedding_block, state_block = cell.reshape(4, self.hidden, -1)
        embedding_block[:, self.embedding : -1] = state_block[:, : self.embedding] = 0
        return cell

    def _windows(self, batch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield time-major ``(inputs, targets)`` windows from a batch-major array."""
        time_major = np.pad(
            batch, ((0, 0), (1, 0)), constant_values=END_SYMBOL
        ).T.copy()
        for start in range(0, batch.shape[1], self.window):
            symbols = time_major[start : start + self.window + 1]
            yield np.maximum(symbols[:-1], END_SYMBOL), symbols[1:]

    def _run(
        self, weights: _Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        """Run the forward pass over one window."""
        (n_steps, batch_size), dtype = inputs.shape, state.dtype
        state_mask = (inputs != END_SYMBOL).astype(dtype)
        cell_inputs = np.empty((n_steps, weights.cell.shape[1], batch_size), dtype)
        gates = np.empty((n_steps, 4, self.hidden, batch_size), dtype)
        states = np.empty((n_steps, self.hidden + 1, batch_size), dtype)
        cell_inputs[:, : self.embedding] = weights.embedding.take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        cell_inputs[:, -1] = states[:, -1] = 1
        for step, gate in enumerate(gates):
            state = np.multiply(
                state, state_mask[step], out=cell_inputs[step, self.embedding : -1]
            )
            np.matmul(weights.cell, cell_inputs[step], out=gate.reshape(-1, batch_size))
            update, reset, candidate, recurrent = gate
            # (1 + tanh(x)) / 2 equals sigmoid(2x).
            sigmoid_gates = np.tanh(gate[:2], out=gate[:2])
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += reset * recurrent
            np.tanh(candidate, out=candidate)
            state = np.add(state, update * (candidate - state), out=states[step, :-1])
        return _ForwardCache(state_mask, cell_inputs, gates, states)

    def _unroll_backwards(
        self,
        weights: _Weights,
        grads: _Weights,
        cache: _ForwardCache,
        d_states: np.ndarray,
    ) -> np.ndarray:
        """Backpropagate through time, accumulating the cell gradients into ``grads``.

        Returns the gradients of the embedded inputs, shaped ``(embedding, n_steps, batch_size)``.
        """
        d_embedded = np.empty((self.embedding, *cache.continues.shape))
        d_gates = np.empty_like(cache.gates[0])
        d_carry = 0
        d_update, d_reset, d_candidate, d_recurrent = d_gates
        d_gates = d_gates.reshape(4 * self.hidden, -1)
        for step in reversed(range(len(d_states))):
            (update, reset, candidate, recurrent), cell_input = (
                cache.gates[step],
                cache.feeds[step],
            )
            d_state = d_states[step] + d_carry
            d_new = d_state * update
            d_old = d_state - d_new
            np.multiply(
                d_old,
                cache.states[step, :-1] - cell_input[self.embedding : -1],
                out=d_update,
            )
            np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_recurrent)
            np.multiply(d_recurrent * (1 - reset), recurrent, out=d_reset)
            d_gates[: 2 * self.hidden] *= 2
            grads.cell[:] += d_gates @ cell_input.T
            d_cell_input = weights.cell.T @ d_gates
            d_embedded[:, step] = d_cell_input[: self.embedding]
            d_carry = (d_old + d_cell_input[self.embedding : -1]) * cache.continues[
                step
            ]
        return d_embedded


class _HierarchicalSoftmax:
    """A two-level softmax for each target in a window: over classes, then within its class.

    ``cells`` holds the flat indices of the window's non-padding targets, sorted by class.
    """

    def __init__(self, weights: _Weights, states: np.ndarray, targets: np.ndarray):
        n_classes, class_size, width = weights.word_output.shape
        self._weights = weights
        self._shape = targets.shape
        order = np.argsort(targets, axis=None, kind="stable")
        self.cells = order[np.count_nonzero(targets == _PADDING) :]
        classes, word_indices = np.divmod(targets.take(self.cells), class_size)
        bounds = np.searchsorted(classes, np.arange(n_classes + 1)).tolist()
        self._groups = [
            (n, slice(a, b)) for n, (a, b) in enumerate(pairwise(bounds)) if a < b
        ]
        self._states = (
            states.transpose(0, 2, 1).reshape(-1, width).take(self.cells, axis=0)
        )

        self._powers = np.empty((n_classes + class_size, len(classes)), states.dtype)
        self._layers = class_logits, word_logits = (
            self._powers[:n_classes],
            self._powers[n_classes:],
        )
        np.matmul(weights.class_output, self._states.T, out=class_logits)
        for class_id, group in self._groups:
            np.matmul(
                weights.word_output[class_id],
                self._states[group].T,
                out=word_logits[:, group],
            )
        np.exp(self._powers, out=self._powers)
        self._totals = np.stack([layer.sum(axis=0) for layer in self._layers])
        target_rows = np.stack([classes, n_classes + word_indices], dtype=np.intp)
        self._answers = target_rows * len(classes) + np.arange(len(classes))

    def log_p(self) -> np.ndarray:
        numerators = np.maximum(
            self._powers.take(self._answers), np.finfo(self._powers.dtype).tiny
        )
        return (np.log(numerators) - np.log(self._totals)).sum(axis=0)

    def backwards(self, grads: _Weights) -> np.ndarray:
        """Write the output layer gradients into ``grads``.

        Returns the hidden state gradients, shaped ``(n_steps, hidden, batch_size)``.
        """
        for layer, totals in zip(self._layers, self._totals):
            layer *= 1 / totals
        self._powers.ravel()[self._answers] -= 1
        d_class, d_word = self._layers
        np.matmul(d_class, self._states, out=grads.class_output)
        # The extra last row stays zero and serves as the gradient for padding positions.
        d_sorted = np.zeros(
            (len(self.cells) + 1, self._states.shape[1] - 1), d_class.dtype
        )
        for class_id, group in self._groups:
            d_logits = d_word[:, group]
            np.matmul(d_logits, self._states[group], out=grads.word_output[class_id])
            np.matmul(
                d_logits.T,
                self._weights.word_output[class_id, :, :-1],
                out=d_sorted[group],
            )
        d_sorted[:-1] += d_class.T @ self._weights.class_output[:, :-1]
        inverse_order = np.full(self._shape, -1)
        inverse_order.ravel()[self.cells] = np.arange(len(self.cells))
        return d_sorted.take(inverse_order, axis=0).transpose(0, 2, 1).copy()


def _pack_sequences(
    lengths: np.ndarray, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's batch row and offset, packing longest first into the shortest row."""
    rows, starts = np.empty((2, len(lengths)), np.int64)
    row_heap = [(0, row) for row in range(batch_size)]
    for seq_idx in np.argsort(-lengths, kind="stable").tolist():
        starts[seq_idx], rows[seq_idx] = row_length, row = row_heap[0]
        heapq.heapreplace(row_heap, (row_length + int(lengths[seq_idx]), row))
    return rows, starts
