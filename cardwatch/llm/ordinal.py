"""Fit a cumulative-logit model with Newton's method, solving for each step by conjugate gradients.

Only matrix-vector products are needed, so the feature matrix can be sparse and arbitrarily wide.
"""

from collections.abc import Callable

import numpy as np

from cardwatch.llm.sparse import SparseRows

MAX_STEPS = 50
TOLERANCE = 1e-3
# Keeps the thresholds finite when the grades are perfectly separable.
THRESHOLD_PENALTY = 1e-3
# Stop the solver once the residual is this fraction of the gradient. The next Newton step corrects the remainder.
SOLVER_TOLERANCE = 0.1


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_logit(
    features: np.ndarray | SparseRows, labels: np.ndarray, grades: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds to the observed grades in `labels`, with a ridge `penalty`.

    A grade with no examples gets zero probability: its two thresholds are equal, or infinite at either end.
    """
    classes, ranks = np.unique(labels, return_inverse=True)
    weights, thresholds = (
        _fit(features, ranks, penalty)
        if len(classes) > 1
        else (np.zeros(features.shape[1]), [])
    )
    return (
        weights,
        np.array([-np.inf, *thresholds, np.inf])[
            np.searchsorted(classes, np.arange(grades - 1), "right")
        ],
    )


def _fit(
    features: np.ndarray | SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that maximize the penalized log-likelihood.

    The likelihood of an example is sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)), where
    `upper` and `lower` are its grade's thresholds minus its score. The log-likelihood is concave.
    """
    num_features = features.shape[1]
    num_thresholds = ranks.max()
    ridge = np.array([penalty] * num_features + [THRESHOLD_PENALTY] * num_thresholds)
    is_upper = np.eye(num_thresholds + 1)[ranks, :-1]
    is_lower = np.eye(num_thresholds + 1)[ranks, 1:]

    def compute_margins(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        thresholds = np.array([-np.inf, *parameters[num_features:], np.inf])
        scores = features @ parameters[:num_features]
        return thresholds[ranks + 1] - scores, thresholds[ranks] - scores

    def compute_loss(parameters: np.ndarray) -> float:
        if (np.diff(parameters[num_features:]) <= 0).any():
            return np.inf
        upper, lower = compute_margins(parameters)
        neg_log_likelihood = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        return neg_log_likelihood.sum() + ridge @ parameters**2 / 2

    def compute_newton_step(parameters: np.ndarray) -> tuple[np.ndarray, float]:
        upper, lower = compute_margins(parameters)
        p_above = sigmoid(-upper)
        p_below = sigmoid(lower)
        gap_grad = np.exp(lower - upper) / -np.expm1(lower - upper)
        gap_jacobian = is_upper - is_lower

        def backpropagate(
            d_upper: np.ndarray, d_lower: np.ndarray, d_gap: np.ndarray
        ) -> np.ndarray:
            d_thresholds = (
                d_upper @ is_upper + d_lower @ is_lower + d_gap @ gap_jacobian
            )
            return np.concatenate([-(d_upper + d_lower) @ features, d_thresholds])

        def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
            score_deltas = features @ vector[:num_features]
            threshold_deltas = vector[num_features:]
            return ridge * vector + backpropagate(
                p_above * (1 - p_above) * (is_upper @ threshold_deltas - score_deltas),
                p_below * (1 - p_below) * (is_lower @ threshold_deltas - score_deltas),
                gap_grad * (1 + gap_grad) * (gap_jacobian @ threshold_deltas),
            )

        gradient = ridge * parameters + backpropagate(-p_above, p_below, -gap_grad)
        step = _solve_linear_system(hessian_vector_product, gradient)
        return step, gradient @ step

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    parameters = np.concatenate(
        [np.zeros(num_features), np.log(cumulative_probs / (1 - cumulative_probs))]
    )
    for _ in range(MAX_STEPS):
        step, predicted_decrease = compute_newton_step(parameters)
        current_loss = compute_loss(parameters)
        while (
            predicted_decrease > TOLERANCE
            and compute_loss(parameters - step) >= current_loss
        ):
            step, predicted_decrease = step / 2, predicted_decrease / 2
        if predicted_decrease <= TOLERANCE:
            break
        parameters -= step
    return parameters[:num_features], parameters[num_features:]


def _solve_linear_system(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system `matvec(x) = rhs` by conjugate gradients, to within `SOLVER_TOLERANCE`."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    residual_sq = initial_residual_sq = np.square(rhs).sum()
    while residual_sq > SOLVER_TOLERANCE**2 * initial_residual_sq:
        product = matvec(direction)
        step_size = residual_sq / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_residual_sq = residual_sq
        residual_sq = np.square(residual).sum()
        direction = residual + residual_sq / prev_residual_sq * direction
    return solution
