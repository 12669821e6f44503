"""A log-bilinear model for next-symbol prediction, trained by noise-contrastive estimation (NCE).

The embeddings of the two preceding symbols are multiplied by position-specific matrices and summed
to give a predicted vector. A symbol's score is the dot product of its output embedding with that
vector, plus its bias (Mnih and Hinton, 2007). Training only has to distinguish the target from a
few noise samples drawn from the unigram distribution (Mnih and Teh, 2012).

All parameters are stored in one flat array, so independently trained copies are easy to average.
"""

from typing import NamedTuple

import numpy as np

CONTEXT_SIZE = 2

# Each group of examples shares one set of noise samples; several groups form a mini-batch.
_GROUP_SIZE = 32
_NOISE_SAMPLES = 8
_GROUPS_PER_STEP = 128


class Layers(NamedTuple):
    """Views into the flat parameters. The last row of ``inputs`` is the start-of-text embedding."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray


class Network(NamedTuple):
    """Model parameters and the relative frequency of each symbol in the training data."""

    frequencies: np.ndarray
    dimensions: int
    parameters: np.ndarray

    def layers(self, flat: np.ndarray | None = None) -> Layers:
        """Split the parameters, or another array of the same size, into per-layer views."""
        shapes = _parameter_shapes(len(self.frequencies), self.dimensions)
        end_offsets = np.cumsum([np.prod(shape) for shape in shapes])
        parts = np.split(self.parameters if flat is None else flat, end_offsets[:-1])
        return Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def init_network(frequencies: np.ndarray, dimensions: int, seed: int = 0) -> Network:
    """Initialise a network that roughly predicts ``frequencies``; its bias is relative to them."""
    size = sum(
        np.prod(shape) for shape in _parameter_shapes(len(frequencies), dimensions)
    )
    parameters = np.random.default_rng(seed).normal(0, 0.05, size).astype(np.float32)
    network = Network(frequencies, dimensions, parameters)
    network.layers().bias[:] = 0
    return network


def _parameter_shapes(n_symbols: int, dimensions: int) -> list[tuple[int, ...]]:
    shapes = [
        (rows, dimensions)
        for rows in (n_symbols + 1, CONTEXT_SIZE * dimensions, n_symbols)
    ]
    return [*shapes, (n_symbols,)]


class Trainer:
    """Trains a copy of a network with AdaGrad."""

    def __init__(self, network: Network, rate: float, seed: int) -> None:
        self.network = network._replace(parameters=network.parameters.copy())
        self._rate = np.float32(rate)
        self._random = np.random.default_rng(seed)
        self._gradient = np.zeros_like(network.parameters)
        self._squares = np.ones_like(network.parameters)
        self._weights, self._slopes = self.network.layers(), self.network.layers(
            self._gradient
        )

    def learn(self, contexts: np.ndarray, targets: np.ndarray) -> None:
        """Train for one epoch on shuffled examples, repeating a few to pad the last group."""
        n_groups = -(-len(targets) // _GROUP_SIZE)
        order = np.resize(
            self._random.permutation(len(targets)), (n_groups, _GROUP_SIZE)
        )
        frequencies = self.network.frequencies
        noise = self._random.choice(
            len(frequencies), (n_groups, _NOISE_SAMPLES), p=frequencies
        )
        for start in range(0, n_groups, _GROUPS_PER_STEP):
            batch_slice = slice(start, start + _GROUPS_PER_STEP)
            rows = order[batch_slice].ravel()
            self._step(
                contexts.take(rows, axis=0), targets.take(rows), noise[batch_slice]
            )

    def _step(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> None:
        weights, gradients = self._weights, self._slopes
        context_vectors = weights.inputs.take(contexts, axis=0).reshape(
            len(targets), -1
        )
        pred = context_vectors @ weights.positions
        grouped = pred.reshape(len(noise), _GROUP_SIZE, -1)
        true_vectors, noise_vectors = (
            weights.outputs.take(s, axis=0) for s in (targets, noise)
        )

        true_scores = np.einsum("ij,ij->i", pred, true_vectors) + weights.bias[targets]
        noise_scores = (
            grouped @ noise_vectors.transpose(0, 2, 1) + weights.bias[noise][:, None]
        )
        true_errors = (_nce_probability(true_scores) - 1)[:, None]
        noise_errors = _nce_probability(noise_scores)

        pred_grad = true_errors * true_vectors + (noise_errors @ noise_vectors).reshape(
            pred.shape
        )
        self._gradient[:] = 0
        gradients.positions[:] = context_vectors.T @ pred_grad
        _scatter_add_rows(gradients.inputs, contexts, pred_grad @ weights.positions.T)
        _scatter_add_rows(gradients.outputs, targets, true_errors * pred)
        _scatter_add_rows(
            gradients.outputs, noise, noise_errors.transpose(0, 2, 1) @ grouped
        )
        _scatter_add_rows(gradients.bias[:, None], targets, true_errors)
        _scatter_add_rows(gradients.bias[:, None], noise, noise_errors.sum(axis=1))

        self._squares += self._gradient**2
        self.network.parameters[:] -= (
            self._rate * self._gradient / np.sqrt(self._squares)
        )


def _nce_probability(scores: np.ndarray) -> np.ndarray:
    """Return the probability that each sample comes from the data rather than the noise.

    Scores are already relative to the noise distribution, so only the sample count is needed.
    """
    return 1 / (1 + _NOISE_SAMPLES * np.exp(np.minimum(-scores, 30)))


def _scatter_add_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    # Avoid ``np.add.at``, which takes a much slower path on arrays deserialised in a task.
    table += np.bincount(flat_indices.ravel(), values.ravel(), table.size).reshape(
        table.shape
    )


class Predictor:
    """Computes exactly normalised log-probabilities.

    A score is a sum of one term per context position. Matrix products therefore precompute all
    terms, and the product of their exponentials gives the softmax denominator for every context.
    """

    def __init__(self, network: Network) -> None:
        weights = network.layers(network.parameters.astype(np.float64))
        self._far, self._near = (
            weights.inputs @ position_matrix @ weights.outputs.T
            for position_matrix in np.split(weights.positions, CONTEXT_SIZE)
        )
        self._near += weights.bias + np.log(np.maximum(network.frequencies, 1e-200))
        self._log_sums = np.log(np.exp(self._far) @ np.exp(self._near).T)

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its row of ``contexts``."""
        lag2, lag1 = contexts.T
        return (
            self._far[lag2, targets]
            + self._near[lag1, targets]
            - self._log_sums[lag2, lag1]
        )
