"""Learned vector space partitioning, based on Dong et al., "Learning Space Partitions" (2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. One small network learns to
assign any vector to a partition from its direction and norm. A second predicts, from a query's direction, which
partitions hold its largest inner products, since these rarely come from low-norm vectors.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from sunledger.llm.neural import Adam, Weights, random_weights, softmax

_GRAPH_NEIGHBOURS = 10
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 400
_BATCH_VECTORS = 256
_LEARNING_RATE = 0.01
_SMOOTHING_STEPS = 40
_EXCHANGE_STEPS = 10


class Router(NamedTuple):
    """Routes vectors and queries to partitions using two single-hidden-layer networks.

    Attributes:
        placer: Weights of the network that assigns vectors to partitions.
        guide: Weights of the network that predicts which partitions hold a query's top matches.
        usual_log_length: Median log scale of the training vectors.
    """

    placer: Weights
    guide: Weights
    usual_log_length: float

    @classmethod
    def fit(cls, sample: np.ndarray, n_partitions: int, seed: int) -> Router:
        rng, (directions, log_scales) = np.random.default_rng(
            seed
        ), _normalize_with_log_scale(sample)
        median_log_scale = float(np.median(log_scales))
        features = _points(sample, median_log_scale)
        neighbours = build_knn_graph(features)
        # Each vector's soft label is the partition distribution of its neighbours, including itself.
        assignment_weights = _train_classifier(
            features,
            partition_graph(neighbours, n_partitions, rng)[neighbours],
            n_partitions,
            rng,
        )
        rescaled = directions * np.exp(log_scales - log_scales.max()).astype(np.float32)
        partition_ids = _forward_pass(assignment_weights, features)[1].argmax(axis=1)
        return cls(
            assignment_weights,
            _train_classifier(
                directions,
                partition_ids[_top_rows_by_inner_product(directions, rescaled, 0)],
                n_partitions,
                rng,
            ),
            median_log_scale,
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        return _forward_pass(self.placer, _points(vectors, self.usual_log_length))[
            1
        ].argmax(axis=1)

    def chances(self, queries: np.ndarray) -> np.ndarray:
        """Return the expected fraction of top matches in each partition, with one row per query."""
        return softmax(
            _forward_pass(self.guide, _normalize_with_log_scale(queries)[0])[1]
        )


@dataclass(frozen=True)
class PartitionModel:
    """A one- or two-level router hierarchy. The second level splits each top-level partition into `width` partitions."""

    top: Router
    below: Mapping[int, Router] = field(default_factory=dict)
    width: int = 1

    @property
    def n_partitions(self) -> int:
        return len(self.top.guide["output"]) * self.width

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        parent_ids = self.top.homes(vectors)
        partition_ids = parent_ids * self.width
        for parent_id in self.below.keys() & set(parent_ids.tolist()):
            partition_ids[parent_ids == parent_id] += self.below[parent_id].homes(
                vectors[parent_ids == parent_id]
            )
        return partition_ids

    def chances(self, queries: np.ndarray) -> np.ndarray:
        probabilities = np.repeat(
            self.top.chances(queries)[:, :, None], self.width, axis=2
        )
        for parent_id, router in self.below.items():
            probabilities[:, parent_id] *= router.chances(queries)
        return probabilities.reshape(len(queries), -1)


def _train_classifier(
    inputs: np.ndarray, labels: np.ndarray, n_classes: int, rng: np.random.Generator
) -> Weights:
    """Train a network to predict the class distribution of each input's row of labels."""
    weights = {
        "hidden": random_weights(rng, _HIDDEN_UNITS, inputs.shape[1]),
        "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
        "output": 0.1 * random_weights(rng, n_classes, _HIDDEN_UNITS),
        "output_bias": np.zeros(n_classes, np.float32),
    }
    optimizer = Adam(weights)
    for step in range(_TRAINING_STEPS):
        batch_indices = rng.integers(len(inputs), size=_BATCH_VECTORS)
        hidden, logits = _forward_pass(weights, inputs[batch_indices])
        error = softmax(logits)
        np.subtract.at(
            error,
            (np.arange(len(batch_indices))[:, None], labels[batch_indices]),
            np.float32(1 / labels.shape[1]),
        )
        hidden_error = (error @ weights["output"]) * (hidden > 0)
        gradients = {
            "output": error.T @ hidden,
            "output_bias": error.sum(axis=0),
            "hidden": hidden_error.T @ inputs[batch_indices],
            "hidden_bias": hidden_error.sum(axis=0),
        }
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / _TRAINING_STEPS))
    return weights


def _forward_pass(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(inputs @ weights["hidden"].T + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"].T + weights["output_bias"]


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, including the point itself."""
    return _top_rows_by_inner_product(points, points, (points * points).sum(axis=1) / 2)


def _top_rows_by_inner_product(
    queries: np.ndarray, vectors: np.ndarray, penalties: np.ndarray | float
) -> np.ndarray:
    """Return the top row indices for each query, scored by inner product minus the row's penalty."""
    k = min(_GRAPH_NEIGHBOURS + 1, len(vectors))
    batches = np.array_split(queries, -(-len(queries) // 256))
    scores = (batch @ vectors.T - penalties for batch in batches)
    return np.vstack(
        [
            np.argpartition(batch_scores, -k, axis=1)[:, -k:].copy()
            for batch_scores in scores
        ]
    )


def partition_graph(
    neighbours: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to a partition by recursive bisection. Partition sizes differ only by rounding."""

    def split_subgraph(
        nodes: np.ndarray, edges: np.ndarray, first_partition: int, count: int
    ) -> None:
        if count == 1 or len(nodes) < 2:
            partition_ids[nodes] = first_partition
            return
        n_lower = count // 2
        is_upper = _bisect(len(nodes), edges, len(nodes) * n_lower // count, rng)
        for mask, child_start, child_count in (
            (~is_upper, first_partition, n_lower),
            (is_upper, first_partition + n_lower, count - n_lower),
        ):
            split_subgraph(
                nodes[mask],
                (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]],
                child_start,
                child_count,
            )

    partition_ids = np.empty(len(neighbours), np.int64)
    knn_edges = np.array(
        [np.repeat(np.arange(len(neighbours)), neighbours.shape[1]), neighbours.ravel()]
    )
    knn_edges = knn_edges[:, knn_edges[0] != knn_edges[1]]
    split_subgraph(
        np.arange(len(neighbours)),
        np.hstack([knn_edges, knn_edges[::-1]]),
        0,
        n_partitions,
    )
    return partition_ids


def _bisect(
    n_nodes: int, edges: np.ndarray, n_lower: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute an approximate spectral bisection, then swap pairs of nodes to reduce the edge cut."""

    def sum_neighbours(values: np.ndarray) -> np.ndarray:
        return np.bincount(edges[0], values[edges[1]], n_nodes)

    embedding = rng.standard_normal(n_nodes)
    degree = sum_neighbours(np.ones(n_nodes))
    for _ in range(_SMOOTHING_STEPS):
        embedding = (embedding + sum_neighbours(embedding)) / (1 + degree)
        embedding -= embedding.mean()
    side = np.ones(n_nodes)
    side[np.argsort(embedding)[:n_lower]] = -1
    for _ in range(_EXCHANGE_STEPS):
        # Moving both ends of an edge gains nothing, so only a random half of the nodes may move in each step.
        gain = np.where(
            rng.random(n_nodes) < 0.5, -side * sum_neighbours(side), -np.inf
        )
        order = np.argsort(-gain)
        to_upper, to_lower = (
            order[side[order] == sign][: min(n_lower, n_nodes - n_lower)]
            for sign in (-1, 1)
        )
        should_swap = gain[to_upper] + gain[to_lower] > 0
        side[to_upper[should_swap]], side[to_lower[should_swap]] = 1, -1
    return side > 0


def _normalize_with_log_scale(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalize non-zero vectors to unit root mean square and return them with their log scale factors."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_rms = np.sqrt(np.mean(np.square(vectors / max_abs), axis=1, keepdims=True))
    return (vectors / max_abs / scaled_rms).astype(np.float32), np.log(
        max_abs
    ) + np.log(scaled_rms)


def _points(vectors: np.ndarray, median_log_scale: float) -> np.ndarray:
    """Return directions plus a log-scale feature, weighted so that doubling the norm is about as far as a 90° rotation."""
    directions, log_scales = _normalize_with_log_scale(vectors)
    scale_feature = (
        2 * np.sqrt(vectors.shape[1]) * (log_scales - median_log_scale).clip(-3, 3)
    )
    return np.hstack([directions, scale_feature.astype(np.float32)])
