"""Low-dimensional logistic regression on examples already aggregated or sampled in Spark."""

import numpy as np

_MAX_STEPS = 200


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
    prior_strength: float,
) -> np.ndarray:
    """Fit MAP weights under a Gaussian prior with damped Newton steps.

    Returns the prior if there are no rows.
    """
    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (sample_weights * (probs - labels)) + prior_strength * (
            weights - prior
        )
        hessian = (features.T * (sample_weights * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + prior_strength * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, np.abs(features @ step).max(initial=0))
        if np.abs(step).max() < 1e-9:
            break
    return weights
