"""Platt scaling: a logistic curve that maps raw log odds to calibrated probabilities."""

from typing import NamedTuple

import numpy as np

_NEWTON_STEPS = 50


class Calibration(NamedTuple):
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, log_odds: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(self.slope * log_odds + self.intercept)))


def fit_calibration(
    log_odds: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> Calibration:
    """Fit the curve to binomial counts by maximum likelihood, L2-regularised towards identity."""
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    params = identity = np.array(Calibration())

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        delta = candidate - identity
        return trials @ np.logaddexp(0, logits) - successes @ logits + delta @ delta / 2

    for _ in range(_NEWTON_STEPS):
        probs = Calibration(*params).probability(log_odds)
        gradient = design.T @ (trials * probs - successes) + params - identity
        hessian = design.T * (trials * probs * (1 - probs)) @ design + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params = min((params - step / 2**halvings for halvings in range(20)), key=loss)
    return Calibration(*params.tolist())
