"""The Adam optimiser (Kingma and Ba, 2015) for small models trained in NumPy."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates ``parameters`` in place, decaying the learning rate linearly from ``rate`` to zero over ``steps``."""

    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one Adam update to every parameter."""
        rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient * gradient - second_moment)
            denominator = (
                np.sqrt(second_moment / (1 - _SQUARE_DECAY**self._taken)) + 1e-8
            )
            param -= rate * first_moment / (1 - _MEAN_DECAY**self._taken) / denominator
