"""NumPy implementation of a log-bilinear language model (Mnih and Hinton, 2007; Mnih and Teh, 2012).

The predicted embedding is the sum of the context token embeddings, each multiplied by a position matrix. A
token's logit is the dot product of its output embedding with that prediction, plus its log frequency and a
learned bias. Training uses noise-contrastive estimation (NCE) with unigram noise, which avoids summing over
the vocabulary; scoring computes the full softmax, so its probabilities sum to one.
"""

from typing import NamedTuple

import numpy as np

NOISE_SAMPLES = 16
LEARNING_RATE = 0.08

_TRAIN_BATCH_TOKENS = 2_048
_TOKENS_PER_NOISE_DRAW = 64
_CONTEXT_BATCH_SIZE = 128
_TOKEN_BATCH_SIZE = 16_384
_REMEMBERED_CONTEXTS = 1 << 22


class LogBilinear(NamedTuple):
    """Model parameters and optimizer state.

    ``weights`` stacks input embeddings, output embeddings and position matrices, so models can be averaged row-wise.
    The last component of a prediction is fixed at 1, so the last component of an output embedding acts as its bias.
    ``effort`` is the Adagrad accumulator of squared gradients for each row.
    """

    frequencies: np.ndarray
    weights: np.ndarray
    effort: np.ndarray

    @classmethod
    def untrained(
        cls, frequencies: np.ndarray, context: int, dimension: int, seed: int
    ) -> "LogBilinear":
        """Initialise a model that predicts the unigram distribution."""
        rng = np.random.default_rng(seed)
        vocab_size = len(frequencies)
        input_emb = rng.normal(0, 0.1, (vocab_size, dimension))
        weights = np.vstack(
            [input_emb, np.zeros_like(input_emb), *[np.eye(dimension)] * context]
        ).astype(np.float32)
        return cls(frequencies, weights, np.full(len(weights), 0.1, np.float32))

    @property
    def context(self) -> int:
        """The context length in tokens."""
        return (len(self.weights) - 2 * len(self.frequencies)) // self.weights.shape[1]

    def parts(self) -> list[np.ndarray]:
        """Return views of the input embeddings, the output embeddings and the stacked position matrices."""
        vocab_size = len(self.frequencies)
        return [
            self.weights[:vocab_size],
            self.weights[vocab_size : 2 * vocab_size],
            self.weights[2 * vocab_size :],
        ]

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated input embeddings and the predicted embedding for each context."""
        input_emb, _, position_weights = self.parts()
        context_emb = input_emb.take(contexts, axis=0).reshape(
            len(contexts), len(position_weights)
        )
        predicted = context_emb @ position_weights
        predicted[:, -1] = 1
        return context_emb, predicted

    def train(
        self, contexts: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one epoch of NCE training over the shuffled examples, updating the weights in place."""
        n_draws = -(-len(targets) // _TOKENS_PER_NOISE_DRAW)
        order = np.resize(
            rng.permutation(len(targets)), n_draws * _TOKENS_PER_NOISE_DRAW
        )
        noise = rng.choice(
            len(self.frequencies), (n_draws, NOISE_SAMPLES), p=self.frequencies
        )
        contexts = contexts.take(order, axis=0)
        targets = targets[order]
        for start in range(0, len(order), _TRAIN_BATCH_TOKENS):
            end = start + _TRAIN_BATCH_TOKENS
            batch_noise = noise[
                start // _TOKENS_PER_NOISE_DRAW : end // _TOKENS_PER_NOISE_DRAW
            ]
            gradient = self.gradient(
                contexts[start:end], targets[start:end], batch_noise
            )
            self.effort[:] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            self.weights[:] -= (
                gradient * (LEARNING_RATE / np.sqrt(self.effort))[:, None]
            )

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss. Each row of ``noise`` is shared by an equal number of examples.

        Noise is sampled from the unigram distribution, so the log frequency in a logit cancels that of the noise.
        """
        _, output_emb, position_weights = self.parts()
        vocab_size, dimension = output_emb.shape
        context_emb, predicted = self.predict(contexts)
        grouped = predicted.reshape(len(noise), -1, dimension)
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)

        target_error = (
            _nce_posterior(np.einsum("ij,ij->i", predicted, target_emb))[:, None] - 1
        )
        noise_error = _nce_posterior(grouped @ noise_emb.transpose(0, 2, 1))
        pred_grad = target_error * target_emb + (noise_error @ noise_emb).reshape(
            -1, dimension
        )
        pred_grad[:, -1] = 0

        row_indices = np.concatenate(
            [contexts.ravel(), vocab_size + targets, vocab_size + noise.ravel()]
        )
        row_grads = [
            pred_grad @ position_weights.T,
            target_error * predicted,
            noise_error.transpose(0, 2, 1) @ grouped,
        ]
        flat_indices = (row_indices[:, None] * dimension + np.arange(dimension)).ravel()
        # An unpickled dtype is not NumPy's canonical instance, which makes ``add.at`` take a much slower path.
        gradient = np.zeros(self.weights.size, self.weights.dtype.type)
        np.add.at(
            gradient,
            flat_indices,
            np.concatenate(row_grads, axis=None).view(gradient.dtype),
        )
        gradient = gradient.reshape(self.weights.shape)
        gradient[2 * vocab_size :] = context_emb.T @ pred_grad
        return gradient


class Scorer:
    """Computes normalised log-probabilities, with a fixed-size cache of the log normalisers of recent contexts."""

    def __init__(self, model: LogBilinear):
        self.model = model
        self.outputs = model.parts()[1].copy()
        self.outputs[:, -1] += np.log(model.frequencies)
        self.shape = (len(self.outputs),) * model.context
        self.codes = np.full(
            min(_REMEMBERED_CONTEXTS, len(self.outputs) ** model.context), -1
        )
        self.log_sums = np.zeros(len(self.codes), np.float32)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        logits = np.empty(len(targets))
        for start in range(0, len(targets), _TOKEN_BATCH_SIZE):
            batch = slice(start, start + _TOKEN_BATCH_SIZE)
            predicted = self.model.predict(contexts[batch])[1]
            logits[batch] = np.einsum(
                "ij,ij->i", predicted, self.outputs.take(targets[batch], axis=0)
            )

        cache_keys = np.ravel_multi_index(contexts.T, self.shape)
        slots = cache_keys % len(self.codes)
        log_sums = self.log_sums[slots]
        is_miss = self.codes[slots] != cache_keys
        new_keys, inverse_indices = np.unique(cache_keys[is_miss], return_inverse=True)
        new_log_sums = self._log_sums(
            np.stack(np.unravel_index(new_keys, self.shape), axis=1)
        )
        log_sums[is_miss] = new_log_sums[inverse_indices]
        write_slots, first_indices = np.unique(
            new_keys % len(self.codes), return_index=True
        )
        self.codes[write_slots], self.log_sums[write_slots] = (
            new_keys[first_indices],
            new_log_sums[first_indices],
        )
        return logits - log_sums

    def _log_sums(self, contexts: np.ndarray) -> np.ndarray:
        log_sums = np.empty(len(contexts), np.float32)
        for start in range(0, len(contexts), _CONTEXT_BATCH_SIZE):
            logits = (
                self.model.predict(contexts[start : start + _CONTEXT_BATCH_SIZE])[1]
                @ self.outputs.T
            )
            max_logits = logits.max(axis=1)
            logits -= max_logits[:, None]
            log_sums[start : start + _CONTEXT_BATCH_SIZE] = max_logits + np.log(
                np.exp(logits, out=logits).sum(axis=1)
            )
        return log_sums


def _nce_posterior(scores: np.ndarray) -> np.ndarray:
    """Return the posterior probability that each scored token is the true target rather than a noise sample."""
    return 0.5 + 0.5 * np.tanh(
        0.5 * (scores - np.log(NOISE_SAMPLES, dtype=scores.dtype))
    )
