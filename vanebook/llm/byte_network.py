"""A small convolutional classifier for byte windows, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014): filters of several widths, max pooling over the window, and a softmax layer.
"""

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16

# Right-pads short windows. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF

_STEPS, _BATCH, _LEARNING_RATE = 500, 128, 0.02


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier.

    Each array in ``filters`` is indexed by (offset, byte, filter). Bytes are one-hot, so multiplication is a lookup.
    """

    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def trained(
        cls, windows: np.ndarray, labels: np.ndarray, num_classes: int, seed: int = 0
    ) -> "ByteNetwork":
        """Train with Adam on cross-entropy loss. Windows are randomly truncated so the model also learns short texts."""
        rng = np.random.default_rng(seed)
        network = cls(
            [
                rng.normal(0, 0.1, (width, 256, FILTERS_PER_WIDTH)).astype(np.float32)
                for width in FILTER_WIDTHS
            ],
            rng.normal(0, 0.1, (len(FILTER_WIDTHS) * FILTERS_PER_WIDTH, num_classes)),
            np.zeros(num_classes),
        )
        parameters = [*network.filters, network.weights, network.bias]
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
        for step in range(1, _STEPS + 1):
            batch_indices = rng.integers(len(windows), size=_BATCH)
            length_mask = np.arange(WINDOW_BYTES) < rng.integers(
                6, 4 * WINDOW_BYTES, size=(_BATCH, 1)
            )
            gradients = network.gradients(
                np.where(length_mask, windows[batch_indices], PADDING_BYTE),
                labels[batch_indices],
            )
            learning_rate = (
                _LEARNING_RATE
                * (1 - step / (_STEPS + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for param, gradient, (first_moment, second_moment) in zip(
                parameters, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each byte window, in batches sized to fit the CPU cache."""
        pooled = [
            np.hstack(
                [
                    feature_map.max(axis=0)
                    for feature_map in self._convolve(windows[start : start + _BATCH])
                ]
            )
            for start in range(0, len(windows), _BATCH)
        ]
        return self._softmax(np.maximum(np.vstack(pooled), 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy with respect to each filter array, the weights and the bias."""
        feature_maps = self._convolve(windows)
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = (self._softmax(pooled) - np.eye(len(self.bias))[labels]) / len(
            labels
        )
        pooled_grads = np.hsplit(
            np.einsum("wc,fc->wf", logit_grads, self.weights) * (pooled > 0),
            len(self.filters),
        )
        gradients = [np.zeros_like(filters) for filters in self.filters]
        for gradient, feature_map, pooled_grad in zip(
            gradients, feature_maps, pooled_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(gradient):
                flat_indices = (
                    np.take_along_axis(windows, max_positions + offset, axis=1).astype(
                        np.intp
                    )
                    * FILTERS_PER_WIDTH
                )
                flat_indices += np.arange(FILTERS_PER_WIDTH)
                offset_grad += np.bincount(
                    flat_indices.ravel(), pooled_grad.ravel(), offset_grad.size
                ).reshape(offset_grad.shape)
        return [
            *gradients,
            np.einsum("wf,wc->fc", pooled, logit_grads),
            logit_grads.sum(axis=0),
        ]

    def _convolve(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by (position, window, filter)."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for filters in self.filters:
            num_positions = len(by_position) - len(filters) + 1
            feature_map = filters[0].take(by_position[:num_positions], axis=0)
            for offset in range(1, len(filters)):
                feature_map += filters[offset].take(
                    by_position[offset : offset + num_positions], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.weights + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
