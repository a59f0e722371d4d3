"""The Adam optimizer (Kingma and Ba, 2015) for small networks in NumPy."""

from collections.abc import Mapping

import numpy as np

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class Adam:
    """Adam optimizer that updates named weight arrays in place."""

    def __init__(self, weights: Mapping[str, np.ndarray]):
        self.weights = weights
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}
        self.n_steps = 0

    def step(self, gradients: Mapping[str, np.ndarray], learning_rate: float) -> None:
        """Apply one optimization step to each weight that has a gradient."""
        self.n_steps += 1
        learning_rate *= (1 - _SCALE_MOMENTUM**self.n_steps) ** 0.5 / (
            1 - _MOMENTUM**self.n_steps
        )
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            weight = self.weights[name]
            # The 1e-20 terms keep the moments of zero-gradient weights from decaying into denormals, which are slow.
            first_moment += (1 - _MOMENTUM) * (gradient + 1e-20 - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (
                gradient * gradient + 1e-20 - second_moment
            )
            weight -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-7)
