"""Platt scaling: calibrate classifier margins into probabilities (Platt, 1999)."""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_RIDGE_PENALTY = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class Calibration:
    """Platt scaling model where the positive-class log-odds are `slope * margin + intercept`."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit on held-out data. With empty input, every predicted probability is 0.5.

        Label smoothing keeps the slope finite when the classes are perfectly separable.
        """
        num_positive = np.count_nonzero(labels)
        num_negative = np.count_nonzero(labels == 0)
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        design_matrix = np.column_stack([margins, np.ones(len(margins))])

        def loss(params: np.ndarray) -> float:
            log_odds = design_matrix @ params
            return (
                np.logaddexp(0, log_odds) - targets * log_odds
            ).sum() + _RIDGE_PENALTY * params @ params / 2

        params = np.zeros(2)
        for _ in range(_MAX_ITERATIONS):
            probs = sigmoid(design_matrix @ params)
            hessian = (
                design_matrix.T * probs * (1 - probs)
            ) @ design_matrix + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(
                hessian, design_matrix.T @ (probs - targets) + _RIDGE_PENALTY * params
            )
            if np.abs(step).max() < 1e-6:
                break
            params = min(
                (params - step / 4**exponent for exponent in range(6)), key=loss
            )
        return cls(*params.tolist())

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * margins + self.intercept)
