"""Gradient descent optimizer for the NumPy models."""

import numpy as np

# Prevents division by zero for weights whose gradient is zero.
_EPSILON = 1e-9 / 0.001**0.5


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the ``weights`` arrays in place."""

    def __init__(self, weights: list[np.ndarray], learning_rate: float):
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = [np.zeros_like(param) for param in weights]
        self._squares = [np.zeros_like(param) for param in weights]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one optimization step, given a gradient for each weight array."""
        self._steps += 1
        # Moments are stored as exponentially decayed sums. Their normalization and bias correction
        # are folded into the learning rate.
        first_moment_scale = 0.1 / (1 - 0.9**self._steps)
        rms_scale = (0.001 / (1 - 0.999**self._steps)) ** 0.5
        for weights, first_moment, second_moment, gradient in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            first_moment *= 0.9
            first_moment += gradient
            update = np.square(gradient)
            second_moment *= 0.999
            second_moment += update
            np.sqrt(second_moment, out=update)
            update += _EPSILON
            np.divide(first_moment, update, out=update)
            update *= self._rate * first_moment_scale / rms_scale
            weights -= update
