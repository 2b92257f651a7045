"""A convolutional classifier for fixed-length byte windows, based on Kim (2014).

The network applies a byte embedding, convolutions with several kernel widths, global max pooling,
and a softmax output layer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from sunledger.llm.neural import Adam, Weights, random_weights, softmax

# Token id used to pad a window past the end of its text.
PADDING = 256

_BATCH_WINDOWS = 64
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCNN:
    widths: tuple[int, ...]
    weights: Weights

    @classmethod
    def untrained(
        cls,
        n_classes: int,
        widths: tuple[int, ...],
        n_filters: int,
        embedding_size: int,
        rng: np.random.Generator,
    ) -> ByteCNN:
        weights = {
            f"filters_{width}": random_weights(rng, n_filters, width * embedding_size)
            for width in widths
        }
        weights["embedding"] = rng.normal(0, 0.3, (PADDING + 1, embedding_size)).astype(
            np.float32
        )
        weights["filter_bias"] = np.zeros(n_filters * len(widths), np.float32)
        weights["output"] = random_weights(rng, n_classes, n_filters * len(widths))
        weights["output_bias"] = np.zeros(n_classes, np.float32)
        return cls(widths, weights)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per byte window."""
        _, feature_maps = self._convolve(windows)
        return self._classify(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy. Max pooling backpropagates only to each filter's argmax."""
        weights = self.weights
        rows = np.arange(len(windows))[:, None]
        patches, feature_maps = self._convolve(windows)
        features, d_logits = self._classify(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        )
        d_logits[rows[:, 0], labels] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ weights["output"]) * (features > 0)
        gradients = {
            "output": d_logits.T @ features,
            "output_bias": d_logits.sum(axis=0),
            "filter_bias": d_pooled.sum(axis=0),
            "embedding": np.zeros_like(weights["embedding"]),
        }
        for width, feature_map, d_max in zip(
            self.widths, feature_maps, np.hsplit(d_pooled, len(self.widths))
        ):
            filters = weights[f"filters_{width}"]
            max_idx = feature_map.argmax(axis=0)
            gradients[f"filters_{width}"] = np.einsum(
                "wf,wfp->fp", d_max, patches[max_idx, rows, : filters.shape[1]]
            )
            byte_ids = windows[rows[:, :, None], max_idx[:, :, None] + np.arange(width)]
            np.add.at(
                gradients["embedding"],
                byte_ids,
                (d_max[:, :, None] * filters).reshape(*byte_ids.shape, -1),
            )
        return gradients

    def fit(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Train in place. About half of the windows are randomly truncated so the model also learns short texts."""
        optimizer = Adam(self.weights)
        length = windows.shape[1]
        for step in range(steps):
            batch_idx = rng.integers(len(windows), size=_BATCH_WINDOWS)
            max_lengths = (
                max(self.widths) + length * (2 * rng.random((_BATCH_WINDOWS, 1))) ** 2
            )
            batch = np.where(
                np.arange(length) < max_lengths, windows[batch_idx], PADDING
            )
            optimizer.step(
                self.gradients(batch, labels[batch_idx]),
                _LEARNING_RATE * (1 - step / steps),
            )

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the widest filter's embedded patches and a feature map per width, indexed by (position, window)."""
        embedded = self.weights["embedding"].take(windows, axis=0)
        dim = embedded.shape[2]
        max_width = max(self.widths)
        sliding = np.lib.stride_tricks.sliding_window_view(
            embedded.reshape(len(windows), -1), max_width * dim, axis=1
        )
        patches = np.ascontiguousarray(sliding[:, ::dim].transpose(1, 0, 2))
        flat_patches = patches.reshape(-1, max_width * dim)
        feature_maps = [
            flat_patches[:, : width * dim] @ self.weights[f"filters_{width}"].T
            for width in self.widths
        ]
        return patches, [
            feature_map.reshape(*patches.shape[:2], -1) for feature_map in feature_maps
        ]

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, softmax(
            features @ self.weights["output"].T + self.weights["output_bias"]
        )
