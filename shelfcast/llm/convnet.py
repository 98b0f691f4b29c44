"""A small convolutional text classifier in NumPy (Kim, EMNLP 2014).

Word embeddings feed convolution filters of several widths, followed by max-over-time pooling and a
logistic output unit. With few labels the network tends to overfit to rare words instead of learning
the predictive ones, so the first embedding channel is not learned: it holds the word's evidence
score, computed from label counts (after Li et al., EMNLP 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import offsets_from_lengths, concat_ranges

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 4
CHANNELS = 8

_BATCH_SIZE = 32
_STEPS_PER_CHECK = 50
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.1
_EMBEDDING_DECAY = 0.001


@dataclass(frozen=True)
class EncodedTexts:
    """A batch of texts, encoded as an embedding row index and an evidence score per word.

    Row 0 represents all out-of-vocabulary words and is never trained.
    """

    rows: np.ndarray
    evidence: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> EncodedTexts:
        starts = self.bounds[indices]
        ends = self.bounds[indices + 1]
        word_indices = concat_ranges(starts, ends)
        return EncodedTexts(
            self.rows[word_indices],
            self.evidence[word_indices],
            offsets_from_lengths(ends - starts),
        )


@dataclass
class ConvNet:
    """A text CNN. ``kernels[tap]`` holds every filter's weights for the word at offset ``tap``."""

    embeddings: np.ndarray
    kernels: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    @classmethod
    def untrained(
        cls, rows: int, base_rate: float, rng: np.random.Generator
    ) -> ConvNet:
        mask = _kernel_mask()
        kernels = rng.normal(0, 0.1, (*mask.shape[:2], CHANNELS))
        kernels[:, :, 0] += 1 / mask.sum(axis=0).ravel()
        # The first filter of each width activates on any text; the rest need increasing evidence.
        biases = np.tile(np.linspace(0.5, -3, FILTERS_PER_WIDTH), len(WIDTHS))
        weights = np.full(len(biases), 0.1)
        intercept = np.log([base_rate / (1 - base_rate)])
        params = (
            np.zeros((rows, CHANNELS)),
            kernels * mask,
            biases,
            weights,
            intercept,
        )
        return cls(*(param.astype(np.float32) for param in params))

    def copy(self) -> ConvNet:
        return ConvNet(**{name: values.copy() for name, values in vars(self).items()})

    def scores(self, texts: EncodedTexts) -> np.ndarray:
        """Return each text's probability of label 1. A text without words activates no filter."""
        return self._forward(texts)[0]

    def gradients(
        self, texts: EncodedTexts, labels: np.ndarray
    ) -> tuple[dict, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense layer gradients, the embedding row indices and those rows' gradients.
        """
        scores, pooled, feature_maps, inputs, spans = self._forward(texts)
        max_positions = np.array(
            [start + feature_maps[:, start:end].argmax(1) for start, end in spans]
        )
        window_indices = max_positions + np.arange(len(self.kernels))[:, None, None]

        logit_grads = ((scores - labels) / len(texts)).astype(np.float32)
        conv_grads = logit_grads[:, None] * self.weights * (pooled > 0)
        dense_grads = {
            "kernels": np.einsum("tf,ktfc->kfc", conv_grads, inputs[window_indices])
            * _kernel_mask(),
            "biases": conv_grads.sum(axis=0),
            "weights": logit_grads @ pooled,
            "intercept": logit_grads.sum(keepdims=True),
        }
        input_grads = conv_grads[None, :, :, None] * self.kernels[:, None]
        input_grads[..., 0] = 0
        rows = _pad_texts(texts.rows, texts.bounds)[window_indices]
        return dense_grads, rows[rows > 0], input_grads[rows > 0]

    def _forward(self, texts: EncodedTexts):
        inputs = self.embeddings.take(_pad_texts(texts.rows, texts.bounds), axis=0)
        inputs[:, 0] = _pad_texts(texts.evidence, texts.bounds)
        output_length = len(inputs) - len(self.kernels) + 1
        feature_maps = self.kernels[0] @ inputs[:output_length].T
        for tap in range(1, len(self.kernels)):
            feature_maps += self.kernels[tap] @ inputs[tap : tap + output_length].T

        # Each text is pooled from its first word through the first padding position after it.
        starts = texts.bounds[:-1] + max(WIDTHS) * np.arange(len(texts))
        spans = np.column_stack([starts, starts + np.diff(texts.bounds) + 1])
        max_values = np.maximum.reduceat(feature_maps, spans.ravel()[:-1], axis=1)[
            :, ::2
        ].T
        pooled = (
            np.maximum(max_values + self.biases, 0)
            * (np.diff(texts.bounds) > 0)[:, None]
        )
        logits = pooled.astype(np.float64) @ self.weights + self.intercept
        return (1 + np.tanh(logits / 2)) / 2, pooled, feature_maps, inputs, spans


def train(
    texts: EncodedTexts,
    labels: np.ndarray,
    is_check: np.ndarray,
    rows: int,
    steps: int,
    seed: int,
) -> ConvNet:
    """Train by mini-batch gradient descent and return the checkpoint with the lowest validation loss.

    ``is_check`` marks the validation texts. The dense layers use Adam. Embeddings use plain SGD with
    weight decay, so a word's embedding changes significantly only when several texts support it.
    """
    rng = np.random.default_rng(seed)
    model = ConvNet.untrained(rows, (labels.sum() + 1) / (len(labels) + 2), rng)
    train_indices = np.flatnonzero(~is_check)
    val_indices = np.flatnonzero(is_check)
    if len(set(labels[train_indices])) < 2:
        return model
    first_moment, second_moment = {}, {}
    best_model, best_loss = model, np.inf
    for step in range(1, steps + 1):
        batch = rng.choice(train_indices, _BATCH_SIZE)
        dense_grads, embedding_rows, embedding_grads = model.gradients(
            texts.take(batch), labels[batch]
        )
        lr_factor = 1 - 0.9 * step / steps
        for name, gradient in dense_grads.items():
            first_moment[name] = 0.9 * first_moment.get(name, 0) + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment.get(name, 0) + 0.01 * gradient**2
            scale = np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-6
            vars(model)[name] -= (
                lr_factor
                * _LEARNING_RATE
                * first_moment[name]
                / (1 - 0.9**step)
                / scale
            )
        np.subtract.at(
            model.embeddings,
            embedding_rows,
            lr_factor * _EMBEDDING_LEARNING_RATE * embedding_grads,
        )

        if step % _STEPS_PER_CHECK == 0:
            model.embeddings *= (1 - _EMBEDDING_DECAY) ** _STEPS_PER_CHECK
            loss = _log_loss(model, texts, labels, val_indices)
            if loss <= best_loss:
                best_model, best_loss = model.copy(), loss
    return best_model


def _log_loss(
    model: ConvNet, texts: EncodedTexts, labels: np.ndarray, indices: np.ndarray
) -> float:
    loss = 0.0
    for start in range(0, len(indices), _BATCH_SIZE):
        batch = indices[start : start + _BATCH_SIZE]
        loss -= np.log(
            1e-9 + np.abs(1 - labels[batch] - model.scores(texts.take(batch)))
        ).sum()
    return loss


def _kernel_mask() -> np.ndarray:
    """Return a mask that is 1 for taps within each filter's width, broadcastable to the kernels."""
    widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    return (np.arange(max(WIDTHS))[:, None] < widths)[:, :, None].astype(np.float32)


def _pad_texts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Zero-pad the end of each text so that no filter window spans two texts."""
    return np.insert(values, np.repeat(offsets[1:], max(WIDTHS)), 0)
