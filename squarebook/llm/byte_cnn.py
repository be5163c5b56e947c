"""A convolutional network over windows of bytes: filters of several widths, max pooling, and a softmax."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from squarebook.llm.adam import Adam

PADDING = 0xFF

_TRAINING_BATCH_SIZE = 64
_INFERENCE_BATCH_SIZE = 32
_MIN_CROP_LENGTH = 6


@dataclass(frozen=True)
class ByteCnn:
    """Byte-level CNN with one (width, 256, filters) kernel per width and a dense layer from filters to classes."""

    kernels: Sequence[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = np.empty((len(windows), len(self.dense)), np.float32)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            columns = np.ascontiguousarray(windows[batch].T, np.intp)
            pooled[batch] = np.hstack(
                [_convolve(kernel, columns).max(axis=0) for kernel in self.kernels]
            )
        return self._classify(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each kernel, then for ``dense`` and ``bias``."""
        columns = np.ascontiguousarray(windows.T, np.intp)
        rows = np.arange(len(windows))
        feature_maps = [_convolve(kernel, columns) for kernel in self.kernels]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = self._classify(features)
        logit_grads[rows, labels] -= 1
        logit_grads /= len(windows)
        feature_grads = np.hsplit(
            (logit_grads @ self.dense.T) * (features > 0), len(self.kernels)
        )

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, feature_grad in zip(
            kernel_grads, feature_maps, feature_grads
        ):
            max_positions = feature_map.argmax(axis=0)
            filters = np.arange(feature_grad.shape[1])
            for offset, offset_grad in enumerate(kernel_grad):
                np.add.at(
                    offset_grad,
                    (columns[max_positions + offset, rows[:, None]], filters),
                    feature_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _classify(self, features: np.ndarray) -> np.ndarray:
        logits = np.einsum("wf,fc->wc", features, self.dense) + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    widths: Sequence[int],
    filters: int,
    steps: int,
    seed: int = 0,
) -> ByteCnn:
    """Train a model on ``windows`` and ``labels``, cropping about half of each batch to generalise to short texts."""
    rng = np.random.default_rng(seed)
    model = ByteCnn(
        [
            rng.normal(0, 0.1, (width, 256, filters)).astype(np.float32)
            for width in widths
        ],
        rng.normal(0, 0.1, (len(widths) * filters, labels.max() + 1)).astype(
            np.float32
        ),
        np.zeros(labels.max() + 1, np.float32),
    )
    optimiser = Adam([*model.kernels, model.dense, model.bias], rate=0.02, steps=steps)
    length = windows.shape[1]
    for _ in range(steps):
        batch = rng.integers(len(windows), size=_TRAINING_BATCH_SIZE)
        crop_mask = np.arange(length) < rng.integers(
            _MIN_CROP_LENGTH, 2 * length, size=(_TRAINING_BATCH_SIZE, 1)
        )
        optimiser.step(
            model.gradients(np.where(crop_mask, windows[batch], PADDING), labels[batch])
        )
    return model


def _convolve(kernel: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return a (position, window, filter) feature map. Convolving one-hot bytes takes one table lookup per offset."""
    num_positions = len(columns) - len(kernel) + 1
    feature_map = kernel[0].take(columns[:num_positions], axis=0)
    for offset in range(1, len(kernel)):
        feature_map += kernel[offset].take(
            columns[offset : offset + num_positions], axis=0
        )
    return feature_map
