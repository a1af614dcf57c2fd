"""A gated recurrent unit (GRU) language model with a class-factored softmax.

Token s is member s % m of class s // m, and its probability is P(class) * P(member | class). This
requires 2m outputs per token instead of m squared. Token 0 marks the end of a document and resets
the hidden state.

Documents are packed into parallel sequences (lanes) and processed in short windows using truncated
backpropagation through time: the hidden state carries across windows, but gradients do not.
Training splits the text into equal-length lanes, while scoring keeps each document in one lane.
"""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimwright.llm.training import Adam, split_weights, zero_weights
from claimwright.llm.words import concat_ranges

END = 0

_PADDING = -1
_MAX_LANES = 512
_MIN_LANES = 4
_MIN_UPDATES = 64


class ForwardCache(NamedTuple):
    """Activations of one window, cached for the backward pass by step, lane and hidden unit."""

    states: np.ndarray
    gates: np.ndarray
    before: np.ndarray
    echoes: np.ndarray


class Gru:
    """A GRU with `hidden` units and a vocabulary of `classes` classes of `classes` tokens each."""

    def __init__(self, hidden: int, classes: int, weights: np.ndarray | None = None):
        self.hidden, self.classes = hidden, classes
        # There are three gates (reset, update, candidate). Each class has its own output layer,
        # and one extra layer at the end predicts the class.
        shapes = [
            (3, classes**2, hidden),
            (3, hidden, hidden),
            (classes + 1, classes, hidden),
            (classes + 1, classes, 1),
        ]
        self.weights = zero_weights(shapes) if weights is None else weights
        self.inputs, self.recurrent, self.outputs, self.biases = split_weights(
            self.weights, shapes
        )

    def __reduce__(self):
        return Gru, (self.hidden, self.classes, self.weights)

    @classmethod
    def untrained(cls, hidden: int, classes: int, frequencies: np.ndarray) -> "Gru":
        """Initialise a network with small random weights and biases from unigram `frequencies`."""
        network = cls(hidden, classes)
        rng = np.random.default_rng(0)
        network.inputs[2] = rng.normal(0, 0.3, network.inputs[2].shape)
        network.inputs[1] = np.linspace(
            -1.5, 1, hidden
        )  # Update gate: long to short timescales.
        network.recurrent[:] = rng.normal(0, 0.3 / hidden**0.5, network.recurrent.shape)
        by_class = frequencies.reshape(classes, classes)
        layer_freqs = np.vstack([by_class, by_class.sum(axis=1)])
        network.biases[..., 0] = np.log(
            layer_freqs / layer_freqs.sum(axis=1, keepdims=True)
        )
        return network

    def with_weights(self, weights: np.ndarray) -> "Gru":
        """Return a network of the same shape with a copy of `weights`."""
        return Gru(self.hidden, self.classes, weights.astype(self.weights.dtype))

    def log_probabilities(self, tokens: np.ndarray, window: int) -> np.ndarray:
        """Return each token's natural log probability given all earlier tokens in its document."""
        log_probs = np.zeros(len(tokens) + 1, self.weights.dtype)
        for positions, _, targets, cache in self._read(
            tokens, _pack_documents_into_lanes(tokens), window
        ):
            log_probs[positions.ravel()] = self.predict(cache.states, targets)[0]
        return log_probs[:-1]

    def train(
        self, tokens: np.ndarray, window: int, optimiser: Adam, learning_rate: float
    ) -> None:
        """Train for one pass over `tokens`, with one optimiser step per window."""
        n_lanes = min(
            max(len(tokens) // (window * _MIN_UPDATES), _MIN_LANES), _MAX_LANES
        )
        positions = np.pad(
            np.arange(len(tokens)), (0, -len(tokens) % n_lanes), constant_values=-1
        )
        for _, inputs, targets, cache in self._read(
            tokens, positions.reshape(n_lanes, -1).T, window
        ):
            optimiser.step(
                self.gradient(inputs, targets, cache) / targets.size, learning_rate
            )

    def forward(self, inputs: np.ndarray, state: np.ndarray) -> ForwardCache:
        """Run the forward pass from `state` over one window of `inputs`, shaped (steps, lanes)."""
        gates = self.inputs.take(inputs, axis=1)
        states, prev_states, candidate_projs = (
            np.empty_like(gates[0]) for _ in range(3)
        )
        for step, is_doc_start in enumerate(inputs == END):
            prev_states[step] = state
            state = prev_states[step]
            state[is_doc_start] = 0
            recurrent_proj = state @ self.recurrent
            sigmoid_gates = gates[:2, step]
            candidate = gates[2, step]
            sigmoid_gates += recurrent_proj[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate_projs[step] = recurrent_proj[2]
            candidate += sigmoid_gates[0] * recurrent_proj[2]
            np.tanh(candidate, out=candidate)
            state = np.add(
                state, sigmoid_gates[1] * (candidate - state), out=states[step]
            )
        return ForwardCache(states, gates, prev_states, candidate_projs)

    def predict(
        self, states: np.ndarray, targets: np.ndarray, grads: "Gru | None" = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log probabilities of `targets` and the loss gradient with respect to `states`.

        The gradient is computed only if `grads` is provided to receive the output layer gradients.
        """
        targets = targets.ravel()
        order = np.argsort(targets, kind="stable")[
            np.count_nonzero(targets == _PADDING) :
        ]
        classes, members = np.divmod(targets[order], self.classes)
        sorted_states = states.reshape(-1, self.hidden).take(order, axis=0)
        bounds = np.searchsorted(classes, np.arange(self.classes + 1)).tolist()
        by_class = [
            (i, slice(*bounds[i : i + 2])) for i in np.flatnonzero(np.diff(bounds))
        ]

        class_logp, class_grads = self._softmax(
            sorted_states, [(self.classes, slice(None))], classes, grads
        )
        member_logp, member_grads = self._softmax(
            sorted_states, by_class, members, grads
        )
        log_probs = np.zeros(len(targets), states.dtype)
        state_grads = np.zeros_like(states)
        log_probs[order] = class_logp + member_logp
        if grads:
            state_grads.reshape(-1, self.hidden)[order] = class_grads + member_grads
        return log_probs, state_grads

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, cache: ForwardCache
    ) -> np.ndarray:
        """Return the gradient of a window's negative log likelihood with respect to all weights."""
        grads = Gru(self.hidden, self.classes, np.zeros_like(self.weights))
        state_grads = self.predict(cache.states, targets, grads)[1]
        proj_grads = np.empty_like(cache.gates)
        candidate_grads = np.empty_like(state_grads)
        recurrent_t = self.recurrent.transpose(0, 2, 1).copy()
        carry_grad = 0
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[:, step]
            state_grad = state_grads[step] + carry_grad
            gated_grad = state_grad * update
            carry_grad = state_grad - gated_grad
            np.multiply(
                gated_grad, 1 - candidate * candidate, out=candidate_grads[step]
            )
            candidate_proj_grad = np.multiply(
                candidate_grads[step], reset, out=proj_grads[2, step]
            )
            np.multiply(
                candidate_proj_grad * cache.echoes[step],
                2 - 2 * reset,
                out=proj_grads[0, step],
            )
            delta = candidate - cache.before[step]
            np.multiply(carry_grad * delta, 2 * update, out=proj_grads[1, step])
            for grad_from_gate in proj_grads[:, step] @ recurrent_t:
                carry_grad += grad_from_gate
            carry_grad[inputs[step] == END] = 0

        proj_grads = proj_grads.reshape(3, -1, self.hidden)
        grads.recurrent[:] = cache.before.reshape(-1, self.hidden).T @ proj_grads
        flat_idx = np.add.outer(
            inputs.astype(np.intp) * self.hidden, np.arange(self.hidden)
        ).ravel()
        for input_grad, gate_grad in zip(
            grads.inputs, (*proj_grads[:2], candidate_grads), strict=True
        ):
            np.add.at(input_grad.reshape(-1), flat_idx, gate_grad.ravel())
        return grads.weights

    def _softmax(
        self,
        states: np.ndarray,
        layers: list[tuple[int, slice]],
        targets: np.ndarray,
        grads: "Gru | None",
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute one softmax factor of `predict`, with one output layer per slice of `states`."""
        scores = np.empty((self.classes, len(states)), states.dtype)
        for layer, span in layers:
            np.add(
                self.outputs[layer] @ states[span].T,
                self.biases[layer],
                out=scores[:, span],
            )
        scores -= scores.max(axis=0)
        target_idx = targets.astype(np.intp) * len(states) + np.arange(len(states))
        target_logits = scores.take(target_idx)
        sum_exp = np.exp(scores, out=scores).sum(axis=0)
        log_probs = target_logits - np.log(sum_exp)
        if not grads:
            return log_probs, None
        scores *= 1 / sum_exp
        scores.reshape(-1)[target_idx] -= 1
        state_grads = np.empty_like(states)
        for layer, span in layers:
            grads.outputs[layer] = scores[:, span] @ states[span]
            grads.biases[layer] = scores[:, span].sum(axis=1, keepdims=True)
            np.matmul(scores[:, span].T, self.outputs[layer], out=state_grads[span])
        return log_probs, state_grads

    def _read(
        self, tokens: np.ndarray, layout: np.ndarray, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, ForwardCache]]:
        """Yield the token positions, inputs, targets and forward cache for each window."""
        input_tokens = np.concatenate([[END], tokens], dtype=np.int16)
        target_tokens = np.concatenate([tokens, [_PADDING]], dtype=np.int16)
        state = np.zeros((layout.shape[1], self.hidden), self.weights.dtype)
        for start in range(0, len(layout), window):
            positions = np.ascontiguousarray(layout[start : start + window])
            inputs = input_tokens[positions]
            cache = self.forward(inputs, state)
            state = cache.states[-1]
            yield positions, inputs, target_tokens[positions], cache


def _pack_documents_into_lanes(tokens: np.ndarray) -> np.ndarray:
    """Return indices into `tokens`, shaped (steps, lanes) and padded with -1.

    Documents are packed greedily, longest first, each into the currently shortest lane.
    """
    ends = np.flatnonzero(tokens == END) + 1
    lengths = np.diff(ends, prepend=0)
    lane_heap = [
        (0, lane) for lane in range(min(_MAX_LANES, len(tokens) // lengths.max()))
    ]
    lanes = np.empty_like(ends)
    offsets = np.empty_like(ends)
    for doc_idx in np.argsort(-lengths, kind="stable").tolist():
        offset, lane = lane_heap[0]
        lanes[doc_idx], offsets[doc_idx] = lane, offset
        heapq.heapreplace(lane_heap, (offset + int(lengths[doc_idx]), lane))
    layout = np.full((len(lane_heap), max(lane_heap)[0]), -1, np.int32)
    layout.reshape(-1)[concat_ranges(lanes * layout.shape[1] + offsets, lengths)] = (
        np.arange(len(tokens))
    )
    return layout.T
