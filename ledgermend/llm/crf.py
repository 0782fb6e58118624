"""Training and inference for linear-chain conditional random fields, vectorised across chains.

All chains are concatenated into one array and delimited by `bounds`. `scores` has one row per
position and one column per label; `transitions[a, b]` is the score of label `b` following `a`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple, Protocol

import numpy as np


class Features(Protocol):
    """A linear map from a weight matrix of shape (`width`, number of labels) to scores."""

    width: int

    def scores(self, weights: np.ndarray) -> np.ndarray: ...

    def totals(self, per_label: np.ndarray) -> np.ndarray:
        """Apply the transposed map: sum each feature over all positions, weighted per label."""


class Crf(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray


def marginals(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the probability of each label at each position, given the whole chain."""
    return _forward_backward(scores, _positions_by_step(bounds), transitions)[0]


def viterbi(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the labels on each chain's highest-scoring path. Ties go to the lower label."""
    steps = _positions_by_step(bounds)
    trellis = []
    for positions in steps:
        step_scores = scores[positions].T
        if trellis:
            step_scores = step_scores + (
                trellis[-1][:, None, : len(positions)] + transitions[:, :, None]
            ).max(axis=0)
        trellis.append(step_scores)
    labels = np.zeros(len(scores), np.int8)
    next_labels = np.zeros(0, np.intp)
    for positions, step_scores in zip(reversed(steps), reversed(trellis), strict=True):
        step_scores[:, : len(next_labels)] += transitions[:, next_labels]
        labels[positions] = next_labels = step_scores.argmax(axis=0)
    return labels


def fit(
    features: Features,
    labels: np.ndarray,
    bounds: np.ndarray,
    n_labels: int,
    penalty: float = 1.0,
    max_iterations: int = 60,
) -> Crf:
    """Maximise the log-likelihood of the labels, with L2 regularisation of strength `penalty`."""
    steps = _positions_by_step(bounds)
    observed = np.eye(n_labels)[labels]
    non_initial = _non_initial_positions(steps)
    observed_transitions = observed[non_initial - 1].T @ observed[non_initial]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(parameters, [features.width])
        scores = features.scores(weights)
        expected, expected_transitions, log_partition = _forward_backward(
            scores, steps, transitions
        )
        loss = (
            log_partition
            - np.vdot(scores, observed)
            - np.vdot(transitions, observed_transitions)
        )
        gradients = [
            features.totals(expected - observed),
            expected_transitions - observed_transitions,
        ]
        l2_gradient = penalty * parameters
        return (
            loss + np.vdot(l2_gradient, parameters) / 2,
            np.vstack(gradients) + l2_gradient,
        )

    initial_params = np.zeros((features.width + n_labels, n_labels))
    return Crf(
        *np.split(
            _minimise_lbfgs(loss_and_gradient, initial_params, max_iterations),
            [features.width],
        )
    )


def _positions_by_step(bounds: np.ndarray) -> list[np.ndarray]:
    """Group the positions of all chains by time step, with longer chains first in each step."""
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:n_chains] + step for step, n_chains in enumerate(active_counts)]


def _non_initial_positions(steps: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.intp), *steps[1:]])


def _forward_backward(
    scores: np.ndarray, steps: list[np.ndarray], transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals, the expected transition counts and the log partition function."""
    max_scores = scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores - max_scores)
    transition_potentials = np.exp(transitions)
    forward = np.empty_like(potentials)
    scale = np.empty_like(max_scores)
    for step, positions in enumerate(steps):
        unnormalised = potentials[positions] * (
            forward[positions - 1] @ transition_potentials if step else 1
        )
        scale[positions] = normaliser = unnormalised.sum(axis=1, keepdims=True)
        forward[positions] = unnormalised / normaliser
    potentials /= scale
    backward = np.ones_like(potentials)
    for positions in reversed(steps[1:]):
        backward[positions - 1] = (
            potentials[positions] * backward[positions]
        ) @ transition_potentials.T
    non_initial = _non_initial_positions(steps)
    expected_transitions = transition_potentials * (
        forward[non_initial - 1].T @ (potentials * backward)[non_initial]
    )
    return (
        forward * backward,
        expected_transitions,
        np.log(scale).sum() + max_scores.sum(),
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a strictly convex objective returning (value, gradient)."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    value, gradient = objective(point)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) < 1e-4:
            break
        direction = -_apply_inverse_hessian(gradient, history)
        for step_size in 0.5 ** np.arange(30):
            step = step_size * direction
            new_value, new_gradient = objective(point + step)
            if new_value < value + 1e-4 * np.vdot(gradient, step):
                break
        else:
            break
        history.append((step, new_gradient - gradient))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    result, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(np.vdot(step, result) / np.vdot(step, grad_delta))
        result -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    result *= np.vdot(step, grad_delta) / np.vdot(grad_delta, grad_delta)
    for step, grad_delta in history:
        result += step * (
            alphas.pop() - np.vdot(grad_delta, result) / np.vdot(step, grad_delta)
        )
    return result
