"""A neural network that predicts a symbol from its left and right context."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np

# Logits are clipped to this value, well below the point where exp overflows float32.
_MAX_LOGIT = 60.0

# Blocks this small fit in the CPU cache, making matrix multiplication faster per row.
_BLOCK_ROWS = 256

Runs = list[tuple[int, slice]]


@dataclass(frozen=True)
class WindowNetwork:
    """A network with context embeddings, one hidden layer and a hierarchical softmax.

    The symbols are the leaves of a tree, and each node has a softmax over its children (Morin and
    Bengio, 2005), so a prediction only computes the logits along one path. The first hidden unit is
    fixed at 1, so its weights act as the biases of all nodes.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    levels: list[np.ndarray]
    """Softmax weights per tree level, root first, with shape (nodes, hidden units, children)."""

    @staticmethod
    def initial(
        counts: np.ndarray, neighbours: int, dimensions: int, units: int, seed: int
    ) -> "WindowNetwork":
        """Initialize to the unigram model of ``counts``, which has one axis per tree level."""
        if dimensions % 2:
            raise ValueError("embeddings need an even number of dimensions")
        rng = np.random.default_rng(seed)
        n_inputs = neighbours * dimensions
        embeddings = rng.normal(0, 0.3, (counts.size, dimensions))
        weights = [
            embeddings,
            rng.normal(0, n_inputs**-0.5, (n_inputs, units)),
            np.zeros(units),
        ]
        for depth, n_children in enumerate(counts.shape):
            child_counts = counts.reshape(
                math.prod(counts.shape[:depth]), n_children, -1
            ).sum(axis=2)
            level = np.zeros((len(child_counts), units, n_children))
            level[:, 0] = np.log(child_counts / child_counts.sum(axis=1, keepdims=True))
            weights.append(level)
        return WindowNetwork.of([array.astype(np.float32) for array in weights])

    @staticmethod
    def of(weights: list[np.ndarray]) -> "WindowNetwork":
        """Build a network from a list of arrays ordered as in :attr:`weights`."""
        embeddings, hidden, hidden_bias, *levels = weights
        return WindowNetwork(embeddings, hidden, hidden_bias, levels)

    @property
    def weights(self) -> list[np.ndarray]:
        """All weight arrays, in the same order as :meth:`gradients`."""
        return [self.embeddings, self.hidden, self.hidden_bias, *self.levels]

    def flat(self) -> np.ndarray:
        """Return all weights flattened into one vector."""
        return np.concatenate([array.ravel() for array in self.weights])

    def with_flat(self, vector: np.ndarray) -> "WindowNetwork":
        """Return a network of the same shape with weights copied from the start of ``vector``."""
        ends = np.cumsum([array.size for array in self.weights])
        parts = np.split(vector.astype(np.float32), ends)
        return WindowNetwork.of(
            [part.reshape(old.shape) for part, old in zip(parts, self.weights)]
        )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log-probability given its context. Expects ascending ``targets``."""
        _, activations = self._hidden_layer(contexts)
        probs = np.ones(len(targets))
        for level, runs, target_indices in self._paths(targets):
            exp_logits = _compute_unnormalised_probs(activations, level, runs)
            probs *= np.maximum(
                exp_logits.take(target_indices), np.finfo(exp_logits.dtype).tiny
            )
            probs /= _row_sums(exp_logits)
        return np.log(probs)

    def gradients(self, contexts: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the summed negative log-likelihood. Expects ascending ``targets``."""
        inputs, activations = self._hidden_layer(contexts)
        unit_grad = np.zeros_like(activations)
        buffer = np.empty_like(activations)
        level_grads = []
        for level, runs, target_indices in self._paths(targets):
            logit_grad = _compute_unnormalised_probs(activations, level, runs)
            logit_grad *= (1 / _row_sums(logit_grad))[:, None]
            logit_grad.ravel()[target_indices] -= 1
            level_grad = np.zeros_like(level)
            transposed = level.swapaxes(1, 2).copy()
            for node, run in runs:
                level_grad[node] += activations[run].T.dot(logit_grad[run])
                logit_grad[run].dot(transposed[node], buffer[run])
            unit_grad += buffer
            level_grads.insert(0, level_grad)
        unit_grad *= np.subtract(
            1, np.square(activations, out=activations), out=activations
        )

        hidden_grad = np.zeros_like(self.hidden)
        transposed = self.hidden.T.copy()
        # Reuse the input buffer: each block is overwritten with its gradient after it is read.
        input_grad = inputs
        for block in _split_into_blocks(len(inputs)):
            hidden_grad += inputs[block].T.dot(unit_grad[block])
            unit_grad[block].dot(transposed, input_grad[block])
        embedding_grad = _sum_gradients_by_symbol(
            contexts, input_grad, len(self.embeddings)
        )
        return [embedding_grad, hidden_grad, _row_sums(unit_grad.T), *level_grads]

    def _hidden_layer(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated context embeddings and the hidden activations."""
        inputs = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        activations = np.empty((len(inputs), len(self.hidden_bias)), inputs.dtype)
        for block in _split_into_blocks(len(inputs)):
            inputs[block].dot(self.hidden, activations[block])
        activations += self.hidden_bias
        np.tanh(activations, out=activations)
        activations[:, 0] = 1
        return inputs, activations

    def _paths(
        self, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Runs, np.ndarray]]:
        """Yield each level's weights, node runs and flat target logit indices, leaves first."""
        nodes = targets
        for level in reversed(self.levels):
            n_children = level.shape[2]
            nodes, child = divmod(nodes, n_children)
            yield level, _find_runs(nodes), np.arange(
                0, len(targets) * n_children, n_children
            ) + child


def _split_into_blocks(rows: int) -> list[slice]:
    return [slice(start, start + _BLOCK_ROWS) for start in range(0, rows, _BLOCK_ROWS)]


def _find_runs(nodes: np.ndarray) -> Runs:
    """Return the runs of consecutive equal ``nodes``, split at block boundaries."""
    is_run_start = np.append(True, nodes[1:] != nodes[:-1])
    is_run_start[::_BLOCK_ROWS] = True
    bounds = pairwise([*np.flatnonzero(is_run_start).tolist(), len(nodes)])
    return [
        (node, slice(*bound))
        for node, bound in zip(nodes[is_run_start].tolist(), bounds)
    ]


def _compute_unnormalised_probs(
    units: np.ndarray, level: np.ndarray, runs: Runs
) -> np.ndarray:
    """Return the unnormalised probabilities of the children of each row's node."""
    logits = np.empty((len(units), level.shape[2]), units.dtype)
    for node, run in runs:
        units[run].dot(level[node], logits[run])
    if logits.max() > _MAX_LOGIT:
        np.minimum(logits, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _sum_gradients_by_symbol(
    contexts: np.ndarray, grads: np.ndarray, symbol_count: int
) -> np.ndarray:
    """Scatter-add the input gradients into one embedding gradient per symbol.

    Scatter-add has a per-element cost, so pairs of floats are added as single complex numbers.
    """
    pairs = grads.view(np.result_type(grads, np.complex64)).ravel()
    indices = _build_index_matrix(symbol_count, len(pairs) // contexts.size)
    sums = np.zeros(indices.shape, pairs.dtype)
    np.add.at(sums.ravel(), indices.take(contexts, axis=0).ravel(), pairs)
    return sums.view(grads.dtype)


@lru_cache(maxsize=2)
def _build_index_matrix(rows: int, columns: int) -> np.ndarray:
    return np.arange(rows * columns).reshape(rows, columns)


def _row_sums(array: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows, matmul is several times faster than ``sum``."""
    return array @ np.ones(array.shape[-1], array.dtype)
