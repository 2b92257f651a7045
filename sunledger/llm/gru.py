"""A GRU language model with a class-factored softmax.

A token's probability is P(class) * P(token | class) (Goodman, 2001), so each step costs two small
softmaxes instead of one over the full vocabulary. Arrays have shape (time, feature, batch): texts are
processed in parallel, one per batch slot, one window of time steps at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from sunledger.llm.batches import lengths_to_offsets
from sunledger.llm.neural import Weights, random_weights, softmax

# Start-of-sequence token. It resets the hidden state of its batch slot.
START = 0

_EPSILON = 1e-30


class _ForwardCache(NamedTuple):
    """Forward-pass activations cached for the backward pass."""

    embedded: np.ndarray
    carried: np.ndarray
    previous: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


class _WithinClassSoftmax(NamedTuple):
    """Results of the within-class softmax, with steps sorted by target class."""

    steps: np.ndarray
    classes: list[tuple[int, slice]]
    states: np.ndarray
    probabilities: np.ndarray
    targets: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RecurrentModel:
    """A GRU language model. Target ids are contiguous within each class, and all classes have the same size."""

    weights: Weights

    @classmethod
    def untrained(
        cls,
        masses: np.ndarray,
        n_inputs: int,
        hidden_size: int,
        rng: np.random.Generator,
    ) -> RecurrentModel:
        """Initialize a model close to the unigram distribution given by `masses`, which has one row per class."""
        class_masses = masses.sum(axis=1)
        return cls(
            {
                "embedding": random_weights(rng, n_inputs, hidden_size),
                "input": random_weights(rng, 3 * hidden_size, hidden_size),
                "recurrent": random_weights(rng, 3 * hidden_size, hidden_size),
                "gate_bias": np.zeros((3 * hidden_size, 1), np.float32),
                "classes": 0.1 * random_weights(rng, len(class_masses), hidden_size),
                "class_bias": np.log(class_masses + 1e-9).astype(np.float32)[:, None],
                "members": 0.1 * random_weights(rng, *masses.shape, hidden_size),
                "member_bias": np.log(masses + 1e-9).astype(np.float32)[:, :, None],
            }
        )

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros(
            (self.weights["recurrent"].shape[1], batch_size),
            self.weights["recurrent"].dtype,
        )

    def log_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the natural log probability of each target and the final hidden state."""
        states = self._run(inputs, state).states
        class_probs, class_targets = self._predict_classes(states, targets)
        members = self._predict_members(states, targets)
        target_probs = class_probs.ravel()[class_targets]
        target_probs[members.steps] *= members.probabilities[members.targets]
        return (
            np.log(np.maximum(target_probs, _EPSILON)).reshape(targets.shape),
            states[-1],
        )

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return gradients of the summed loss (BPTT truncated at the window start) and the final hidden state."""
        cache = self._run(inputs, state)
        gradients, d_states = self._output_gradients(cache.states, targets)
        return (
            gradients | self._recurrent_gradients(cache, inputs, d_states),
            cache.states[-1],
        )

    def _run(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        weights, hidden_size = self.weights, len(state)
        embedded = weights["embedding"].take(inputs, axis=0)
        state_mask = (inputs != START).astype(state.dtype)
        gates = weights["input"] @ embedded.transpose(0, 2, 1)
        gates += weights["gate_bias"]
        prev_states, gated_proj, states = np.empty(
            (3, len(inputs), *state.shape), state.dtype
        )
        for step, gate in enumerate(gates):
            state = np.multiply(state, state_mask[step], out=prev_states[step])
            hidden_proj = weights["recurrent"] @ state
            reset_update = gate[: 2 * hidden_size]
            candidate = gate[2 * hidden_size :]
            reset_update += hidden_proj[: 2 * hidden_size]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
            np.tanh(reset_update, out=reset_update)
            reset_update += 1
            reset_update *= 0.5
            candidate += np.multiply(
                reset_update[:hidden_size],
                hidden_proj[2 * hidden_size :],
                out=gated_proj[step],
            )
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                reset_update[hidden_size:] * (state - candidate),
                out=states[step],
            )
        return _ForwardCache(
            embedded, state_mask, prev_states, gated_proj, gates, states
        )

    def _recurrent_gradients(
        self, cache: _ForwardCache, inputs: np.ndarray, d_states: np.ndarray
    ) -> Weights:
        weights = self.weights
        hidden_size = d_states.shape[1]
        gradients = {
            name: np.zeros_like(weights[name]) for name in ("input", "recurrent")
        }
        d_embedded = np.empty((hidden_size, *inputs.shape), d_states.dtype)
        d_next = 0
        d_gates, d_bias = np.zeros((2, *cache.gates.shape[1:]), d_states.dtype)
        d_reset, d_update, d_candidate_preact = d_gates.reshape(3, hidden_size, -1)
        for step in reversed(range(len(inputs))):
            reset, update, candidate = cache.gates[step].reshape(3, hidden_size, -1)
            d_state = d_states[step] + d_next
            d_prev_direct = d_state * update
            d_candidate = d_state - d_prev_direct
            np.multiply(d_candidate, 1 - candidate * candidate, out=d_candidate_preact)
            np.multiply(d_candidate, 2 * (cache.states[step] - candidate), out=d_update)
            np.multiply(
                d_candidate_preact * cache.recalled[step], 2 - 2 * reset, out=d_reset
            )
            d_bias += d_gates
            gradients["input"] += d_gates @ cache.embedded[step]
            d_embedded[:, step] = weights["input"].T @ d_gates
            d_candidate_preact *= reset
            gradients["recurrent"] += d_gates @ cache.previous[step].T
            d_next = (d_prev_direct + weights["recurrent"].T @ d_gates) * cache.carried[
                step
            ]
        token_ids = inputs.ravel().astype(np.intp)
        n_inputs = len(weights["embedding"])
        columns = [
            np.bincount(token_ids, d_feature.ravel(), n_inputs)
            for d_feature in d_embedded
        ]
        gradients["embedding"] = np.stack(columns, axis=1).astype(d_gates.dtype)
        return gradients | {"gate_bias": d_bias.sum(axis=1, keepdims=True)}

    def _predict_classes(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all class probabilities and the flat indices of the target classes within them."""
        logits = self.weights["classes"] @ states
        logits += self.weights["class_bias"]
        n_steps, n_classes, batch_size = logits.shape
        rows = (
            np.arange(n_steps)[:, None] * n_classes
            + targets // self.weights["members"].shape[1]
        )
        return (
            softmax(logits, axis=1),
            (rows * batch_size + np.arange(batch_size)).ravel(),
        )

    def _predict_members(
        self, states: np.ndarray, targets: np.ndarray
    ) -> _WithinClassSoftmax:
        n_classes, class_size, hidden_size = self.weights["members"].shape
        class_ids, member_ids = np.divmod(targets.ravel(), class_size)
        bounds = lengths_to_offsets(
            np.bincount(class_ids, minlength=n_classes)
        ).tolist()
        order = np.argsort(class_ids.astype(np.uint16), kind="stable")
        spans = [
            (class_id, slice(*ends))
            for class_id, ends in enumerate(zip(bounds, bounds[1:]))
            if ends[0] < ends[1]
        ]
        sorted_states = (
            states.transpose(0, 2, 1).reshape(-1, hidden_size).take(order, axis=0)
        )
        logits = np.empty((class_size, len(order)), states.dtype)
        for class_id, span in spans:
            products = self.weights["members"][class_id] @ sorted_states[span].T
            np.add(products, self.weights["member_bias"][class_id], out=logits[:, span])
        return _WithinClassSoftmax(
            order,
            spans,
            sorted_states,
            softmax(logits, axis=0),
            (member_ids[order], np.arange(len(order))),
        )

    def _output_gradients(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        weights, (n_steps, hidden_size, batch_size) = self.weights, states.shape
        d_class_logits, class_targets = self._predict_classes(states, targets)
        d_class_logits.ravel()[class_targets] -= 1
        gradients = {
            "classes": (d_class_logits @ states.transpose(0, 2, 1)).sum(axis=0),
            "class_bias": d_class_logits.sum(axis=0).sum(axis=1, keepdims=True),
            "members": np.zeros_like(weights["members"]),
            "member_bias": np.zeros_like(weights["member_bias"]),
        }
        members = self._predict_members(states, targets)
        members.probabilities[members.targets] -= 1
        d_member_states = np.empty((targets.size, hidden_size), states.dtype)
        for class_id, span in members.classes:
            d_member_logits = members.probabilities[:, span]
            gradients["members"][class_id] = d_member_logits @ members.states[span]
            gradients["member_bias"][class_id] = d_member_logits.sum(
                axis=1, keepdims=True
            )
            d_member_states[members.steps[span]] = (
                d_member_logits.T @ weights["members"][class_id]
            )
        d_states = weights["classes"].T @ d_class_logits
        d_states += d_member_states.reshape(n_steps, batch_size, hidden_size).transpose(
            0, 2, 1
        )
        return gradients, d_states
