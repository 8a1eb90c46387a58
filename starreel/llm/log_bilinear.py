"""A log-bilinear model of word class sequences, trained with noise-contrastive estimation (NCE).

The predicted vector is the sum of the context class embeddings, each scaled by its position
weights. A class's logit is the dot product of its target embedding with that vector, plus its bias
(Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language models",
2012).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from starreel.llm.arrays import sizes_to_offsets

# Class IDs are one byte each. This one is reserved for start-of-sequence padding.
START_CLASS = 255

CONTEXT_SIZE = 4
EMBEDDING_DIM = 16

LEARNING_RATE = 0.1
# Token groups per training step. Tokens in a group share their noise samples.
GROUPS_PER_STEP = 32
GROUP_TOKENS = 32
NOISE_SAMPLES = 16

SCORE_BATCH_TOKENS = 512


class LogBilinear:
    """Log-bilinear language model over word classes.

    ``state`` holds all weights in its first row and their accumulated squared gradients in its
    second. Before training, the model assigns each class its ``prior`` probability.
    """

    def __init__(self, prior: np.ndarray, state: np.ndarray | None = None):
        self.prior = prior
        shapes = [
            (START_CLASS + 1, EMBEDDING_DIM),
            (CONTEXT_SIZE, EMBEDDING_DIM),
            (len(prior), EMBEDDING_DIM + 1),
        ]
        offsets = sizes_to_offsets([rows * columns for rows, columns in shapes])
        self.state = np.zeros((2, offsets[-1]), np.float32)
        weight_views = np.split(self.state[0], offsets[1:-1])
        # The last column of the target embeddings is the bias.
        self._contexts, self._positions, self._targets = map(
            np.reshape, weight_views, shapes
        )
        if state is not None:
            self.state[:] = state
            return
        self._contexts[:] = np.random.default_rng(0).normal(0, 0.1, shapes[0])
        self._positions[:] = CONTEXT_SIZE**-0.5
        self._targets[:, -1] = np.log(prior)
        self.state[1] = 10

    def learn(self, sequences: Sequence[bytes], rng: np.random.Generator) -> None:
        """Run one epoch of mini-batch Adagrad over the shuffled tokens."""
        classes, indices = _pad_sequences(sequences)
        indices = rng.permutation(indices)
        batch_size = GROUPS_PER_STEP * GROUP_TOKENS
        noise_shape = (-(-len(indices) // batch_size), GROUPS_PER_STEP, NOISE_SAMPLES)
        for step, noise in enumerate(
            rng.choice(len(self.prior), noise_shape, p=self.prior)
        ):
            batch = indices[step * batch_size : (step + 1) * batch_size]
            gradient = self.gradient(
                classes, batch, noise if len(batch) == batch_size else noise[:1]
            )
            self.state[1] += gradient**2
            self.state[0] += LEARNING_RATE * gradient / np.sqrt(self.state[1])

    def gradient(
        self, classes: np.ndarray, indices: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Return the NCE objective's gradient for the tokens at ``indices`` and per-group noise."""
        labels = classes[indices]
        predicted = self._predict(classes, indices)
        grouped = predicted.reshape(len(noise), -1, EMBEDDING_DIM + 1)
        label_vectors = self._targets.take(labels, 0)
        noise_vectors = self._targets.take(noise, 0)
        noise_log_odds = np.log(NOISE_SAMPLES * self.prior).astype(np.float32)
        positive_grad = _sigmoid(
            noise_log_odds[labels] - np.einsum("td,td->t", predicted, label_vectors)
        )[:, None]
        negative_grad = -_sigmoid(
            grouped @ noise_vectors.mT - noise_log_odds[noise][:, None]
        )

        target_grad = _sum_by_class(labels, positive_grad * predicted, len(self.prior))
        target_grad += _sum_by_class(
            noise.ravel(), negative_grad.mT @ grouped, len(self.prior)
        )
        predicted_grad = positive_grad * label_vectors + (
            negative_grad @ noise_vectors
        ).reshape(predicted.shape)
        predicted_grad = predicted_grad[:, :-1].astype(np.float64)
        grad_by_lag = np.array(
            [
                _sum_by_class(
                    classes[indices - 1 - lag], predicted_grad, START_CLASS + 1
                )
                for lag in range(CONTEXT_SIZE)
            ]
        )
        context_grad = np.einsum("pcd,pd->cd", grad_by_lag, self._positions)
        position_grad = np.einsum("pcd,cd->pd", grad_by_lag, self._contexts)
        return np.concatenate(
            [context_grad, position_grad, target_grad], axis=None, dtype=np.float32
        )

    def log10_probabilities(self, sequences: Sequence[bytes]) -> np.ndarray:
        """Return each token's log10 probability given its context, using a full softmax."""
        classes, indices = _pad_sequences(sequences)
        log_probs = np.empty(len(indices))
        for start in range(0, len(indices), SCORE_BATCH_TOKENS):
            batch = indices[start : start + SCORE_BATCH_TOKENS]
            logits = self._targets @ self._predict(classes, batch).T
            logits -= logits.max(axis=0)
            label_logits = logits[classes[batch], np.arange(len(batch))]
            exp_sums = np.exp(logits, out=logits).sum(axis=0)
            log_probs[start : start + SCORE_BATCH_TOKENS] = label_logits - np.log(
                exp_sums
            )
        return log_probs / np.log(10)

    def _predict(self, classes: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return one predicted vector per index, with a trailing 1 for the bias term."""
        tables = np.full(
            (CONTEXT_SIZE, START_CLASS + 1, EMBEDDING_DIM + 1),
            1 / CONTEXT_SIZE,
            np.float32,
        )
        tables[:, :, :-1] = self._contexts * self._positions[:, None]
        return sum(
            tables[lag].take(classes[indices - 1 - lag], 0)
            for lag in range(CONTEXT_SIZE)
        )


def _pad_sequences(sequences: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated sequences, each left-padded with START_CLASS, and token indices."""
    classes = np.frombuffer(
        bytes([START_CLASS] * CONTEXT_SIZE).join((b"", *sequences)), np.uint8
    )
    return classes, np.flatnonzero(classes != START_CLASS)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_by_class(
    classes: np.ndarray, vectors: np.ndarray, n_classes: int
) -> np.ndarray:
    """Sum the vectors by class ID."""
    dim = vectors.shape[-1]
    flat_indices = np.arange(n_classes * dim).reshape(n_classes, dim).take(classes, 0)
    return np.bincount(flat_indices.ravel(), vectors.ravel(), n_classes * dim).reshape(
        n_classes, dim
    )
