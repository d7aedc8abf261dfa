"""A small GRU language model with a class-factored softmax, implemented in NumPy.

P(id | history) = P(class | state) * P(id | class, state), with consecutive ids in classes of equal
size. Ids below `listed` represent individual words. Each remaining id represents a group of words,
which the caller must disambiguate. Id 0 marks the end of a document and, as an input, starts the
next one from a zero hidden state.

Hidden states are laid out as (token, feature), so each step reads whole rows for cache locality.
Logits are laid out as (category, token), which keeps the softmax sums vectorised.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from gridloom.llm.ragged import offsets_of, owners, spans

END = 0

_SCORING_WINDOW = 4096


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gates are ordered reset, update, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    class_out: np.ndarray
    class_bias: np.ndarray
    word_out: np.ndarray
    word_bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """Model dimensions, with forward and backward passes over a flat parameter vector."""

    hidden: int = 24
    word_classes: int = 32
    group_classes: int = 2
    class_size: int = 32

    @property
    def listed(self) -> int:
        """Number of tokens with a dedicated id."""
        return self.word_classes * self.class_size

    @property
    def ids(self) -> int:
        """Total number of ids, including group ids."""
        return (self.word_classes + self.group_classes) * self.class_size

    def view(self, flat: np.ndarray) -> Weights:
        """Return matrix views into a flat parameter or gradient vector."""
        bounds = offsets_of([math.prod(shape) for shape in self._shapes()])
        return Weights(*map(np.reshape, np.split(flat, bounds[1:-1]), self._shapes()))

    def initial(self, counts: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict the unigram distribution given by `counts`."""
        size = sum(map(math.prod, self._shapes()))
        params = (
            np.random.default_rng(0)
            .normal(0, 0.5 / self.hidden**0.5, size)
            .astype(np.float32)
        )
        weights = self.view(params)
        counts = counts + 1e-12
        counts_by_class = counts.reshape(-1, self.class_size)
        weights.class_bias[:, 0] = np.log(counts_by_class.sum(axis=1))
        weights.word_bias[:, :, 0] = np.log(counts_by_class)
        weights.class_out[:] = weights.word_out[:] = weights.gate_bias[:] = 0
        # Initialise the update gate biases for memory timescales of two to fifty tokens.
        weights.gate_bias[self.hidden : 2 * self.hidden, 0] = np.linspace(
            -1, 4, self.hidden
        )
        return params

    def log_likelihoods(
        self, params: np.ndarray, tokens: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return each document's natural log probability, carrying the hidden state throughout.

        Documents are batched in descending order of length, so the active ones always form a prefix
        of the batch. The output layer is applied to one window of time steps at a time.
        """
        weights = self.view(params)
        order = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        doc_idx = order[spans(0, batch_sizes)]
        token_idx = offsets_of(lengths)[doc_idx] + owners(batch_sizes)
        inputs = np.roll(tokens, 1)[token_idx]
        targets = tokens[token_idx]
        step_starts = offsets_of(batch_sizes)

        state = np.zeros((len(lengths), self.hidden), params.dtype)
        totals = np.zeros(len(lengths))
        window_starts = np.searchsorted(
            step_starts, np.arange(0, len(token_idx), _SCORING_WINDOW)
        )
        cell = _GRUCell(weights)
        for first, last in pairwise(np.unique([*window_starts, len(batch_sizes)])):
            window = slice(step_starts[first], step_starts[last])
            window_inputs = inputs[window]
            states = np.empty((len(window_inputs), self.hidden), params.dtype)
            for start, stop in pairwise(
                (step_starts[first : last + 1] - window.start).tolist()
            ):
                prev_state = state[: stop - start]
                state = states[start:stop]
                cell.forward(window_inputs[start:stop], prev_state, state)
            log_probs = self._predict(weights, states, targets[window])[0]
            totals += np.bincount(doc_idx[window], log_probs, len(lengths))
        return totals

    def gradient(
        self,
        params: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (time, batch) token window.

        Uses truncated backpropagation through time: gradients do not flow into the initial state.
        """
        weights = self.view(params)
        flat_grad = np.zeros_like(params)
        grads = self.view(flat_grad)
        cell = _GRUCell(weights)
        states = np.empty((*inputs.shape, self.hidden), params.dtype)
        caches = []
        resets = [np.flatnonzero(is_end) for is_end in inputs == END]
        for step_inputs, reset_idx, next_state in zip(inputs, resets, states):
            prev_state, state = state.copy(), next_state
            prev_state[reset_idx] = 0
            caches.append(cell.forward(step_inputs, prev_state, state))

        flat_states = states.reshape(-1, self.hidden)
        log_probs, grad_states = self._predict(
            weights, flat_states, targets.ravel(), grads
        )
        grad_states = grad_states.reshape(states.shape)
        grad_hidden = np.zeros_like(state)
        for step in reversed(range(len(caches))):
            grad_hidden += grad_states[step]
            grad_hidden = cell.backward(caches[step], grad_hidden, grads)
            grad_hidden[resets[step]] = 0
        return -float(log_probs.mean()), flat_grad / inputs.size, state

    def _shapes(self) -> list[tuple[int, ...]]:
        size = self.hidden
        num_classes = self.word_classes + self.group_classes
        gate_shape = (3 * size, size)
        word_shape = (num_classes, self.class_size)
        output_shapes = [
            (num_classes, size),
            (num_classes, 1),
            (*word_shape, size),
            (*word_shape, 1),
        ]
        return [(self.ids, size), gate_shape, gate_shape, (3 * size, 1), *output_shapes]

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        ids: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each id given its hidden state.

        If `grads` is provided, write the output layer's gradients to it and also return the
        gradient with respect to the states.
        """
        order = np.argsort(ids.astype(np.min_scalar_type(self.ids)), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(ids))
        states = _append_bias_feature(states).take(order, 0)
        ids = ids.take(order)
        class_idx = ids // self.class_size
        word_idx = ids - class_idx * self.class_size
        bounds = np.searchsorted(
            class_idx, np.arange(len(weights.word_out) + 1)
        ).tolist()
        class_slices = [slice(start, stop) for start, stop in pairwise(bounds)]

        class_logits = np.hstack([weights.class_out, weights.class_bias]) @ states.T
        word_logits = np.empty((self.class_size, len(ids)), states.dtype)
        for weight, class_slice in zip(
            np.dstack([weights.word_out, weights.word_bias]), class_slices
        ):
            np.matmul(weight, states[class_slice].T, out=word_logits[:, class_slice])
        compute_grad = grads is not None
        log_probs = (
            _softmax(class_logits, class_idx, compute_grad)
            + _softmax(word_logits, word_idx, compute_grad)
        )[inverse_order]
        if not compute_grad:
            return log_probs, None

        grad_word = np.empty(
            (len(class_slices), self.class_size, self.hidden + 1), states.dtype
        )
        grad_states = np.empty((len(ids), self.hidden), states.dtype)
        for weight, grad_weight, class_slice in zip(
            weights.word_out, grad_word, class_slices
        ):
            grad_logits = word_logits[:, class_slice]
            np.matmul(grad_logits, states[class_slice], out=grad_weight)
            np.matmul(grad_logits.T, weight, out=grad_states[class_slice])
        grad_states += class_logits.T @ weights.class_out
        grad_class = class_logits @ states
        grads.class_out[:], grads.class_bias[:] = grad_class[:, :-1], grad_class[:, -1:]
        grads.word_out[:], grads.word_bias[:] = (
            grad_word[:, :, :-1],
            grad_word[:, :, -1:],
        )
        return log_probs, grad_states.take(inverse_order, 0)


class _StepCache(NamedTuple):
    """Activations from one forward step, cached for the backward pass.

    `recalled` is the candidate's recurrent term scaled by the reset gate. `retained` is
    `update * (previous - candidate)`, which is added to the candidate to give the next state.
    """

    inputs: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    candidate: np.ndarray
    recalled: np.ndarray
    retained: np.ndarray


class _GRUCell:
    """GRU cell with fixed weights and a lookup table of precomputed input projections per id.

    The sigmoid is computed as (1 + tanh(x / 2)) / 2, with the halving of x folded into the weights.
    """

    def __init__(self, weights: Weights):
        size = weights.embedding.shape[1]
        self._embedding = _append_bias_feature(weights.embedding)
        self._cells = np.arange(weights.embedding.size).reshape(-1, size)
        self._from_input = weights.from_input.reshape(3, size, size)
        self._from_state = weights.from_state.reshape(3, size, size)
        scales = np.array([0.5, 0.5, 1], weights.embedding.dtype)[:, None, None]
        self._recurrence = np.ascontiguousarray(self._from_state.mT * scales)
        self._drives = weights.embedding @ np.ascontiguousarray(
            self._from_input.mT * scales
        )
        self._drives += weights.gate_bias.reshape(3, 1, size) * scales

    def forward(
        self, inputs: np.ndarray, prev_state: np.ndarray, state: np.ndarray
    ) -> _StepCache:
        """Advance each row of `prev_state` by one input id, writing the result to `state`."""
        input_proj = self._drives.take(inputs, 1)
        hidden_proj = prev_state @ self._recurrence
        gates = input_proj[:2]
        candidate = input_proj[2]
        reset_term = hidden_proj[2]
        gates += hidden_proj[:2]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        reset_term *= gates[0]
        candidate += reset_term
        np.tanh(candidate, out=candidate)
        update_term = np.subtract(prev_state, candidate, out=hidden_proj[1])
        update_term *= gates[1]
        np.add(candidate, update_term, out=state)
        return _StepCache(inputs, prev_state, gates, candidate, reset_term, update_term)

    def backward(
        self, cache: _StepCache, grad_state: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Accumulate one step's gradients into `grads` and return the previous state's gradient."""
        grad_gates = np.empty((3, *grad_state.shape), grad_state.dtype)
        size = grad_state.shape[1]
        grad_reset, grad_update, grad_candidate = grad_gates
        np.subtract(1, cache.gates, out=grad_gates[:2])
        np.subtract(1, cache.candidate * cache.candidate, out=grad_candidate)
        grad_update *= grad_state
        grad_candidate *= grad_update
        grad_update *= cache.retained
        grad_reset *= cache.recalled
        grad_reset *= grad_candidate

        grad_input_weights = (
            grad_gates.mT @ self._embedding.take(cache.inputs, 0)
        ).reshape(3 * size, -1)
        grads.from_input[:] += grad_input_weights[:, :-1]
        grads.gate_bias[:] += grad_input_weights[:, -1:]
        flat_idx = self._cells.take(cache.inputs, 0)
        grad_embedded = _backprop_gates(grad_gates, self._from_input)
        np.add.at(grads.embedding.ravel(), flat_idx.ravel(), grad_embedded.ravel())

        grad_candidate *= cache.gates[0]
        grads.from_state[:] += (grad_gates.mT @ cache.previous).reshape(3 * size, -1)
        grad_prev_state = _backprop_gates(grad_gates, self._from_state)
        grad_prev_state += grad_state * cache.gates[1]
        return grad_prev_state


def _append_bias_feature(rows: np.ndarray) -> np.ndarray:
    """Append a column of ones so that a single matrix product also applies the bias."""
    augmented = np.empty((len(rows), rows.shape[1] + 1), rows.dtype)
    augmented[:, :-1], augmented[:, -1] = rows, 1
    return augmented


def _backprop_gates(grad_gates: np.ndarray, gate_weights: np.ndarray) -> np.ndarray:
    """Return the gradient with respect to the shared input of the three gate projections."""
    total, update_grad, candidate_grad = grad_gates @ gate_weights
    total += update_grad
    total += candidate_grad
    return total


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log probability of each column's target.

    Overwrites `logits` in place. If `compute_grad` is true, it holds the loss gradient on return.
    """
    flat_logits = logits.reshape(-1)
    target_idx = targets * np.int64(len(targets)) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = flat_logits[target_idx]
    exp_sums = np.exp(logits, out=logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / exp_sums
        flat_logits[target_idx] -= 1
    return target_logits - np.log(exp_sums)


class AdamTrainer:
    """Trains a local copy of the global parameters with Adam on one partition of the corpus."""

    def __init__(
        self, network: Network, params: np.ndarray, learning_rate: float, window: int
    ):
        self.flat, self.tokens = params.copy(), 0
        self._network = network
        self._rate = learning_rate
        self._window = window
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Run one training pass over whole documents.

        Tokens are split into a batch of equal-length sequences, padded by wrapping to the start.
        """
        batch_size = int(np.clip(len(tokens) // (128 * self._window), 16, 256))
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(seq, shape).T.copy() for seq in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((batch_size, self._network.hidden), np.float32)
        for start in range(0, len(inputs), self._window):
            steps = slice(start, start + self._window)
            _, grad, state = self._network.gradient(
                self.flat, inputs[steps], targets[steps], state
            )
            self._update(grad)
        self.tokens += len(tokens)

    def _update(self, grad: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (grad - self._mean)
        self._square += 0.01 * (grad * grad - self._square)
        scale = np.sqrt(self._square / (1 - 0.99**self._updates)) + 1e-4
        # Skipping bias correction of the first moment acts as a learning rate warmup.
        self.flat -= self._rate * self._mean / scale
