"""A linear-chain conditional random field with two labels, bad (0) and good (1), vectorised across sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (2001).
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary linear-chain CRF.

    A row's emission score for the good label is the dot product of `weights` with its own and its neighbours'
    standardised features, plus `bias`. Each pair of adjacent labels adds `transitions[previous, current]`.
    """

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each row's marginal probability of the good label, given its whole sequence."""
        emissions = (
            add_neighbour_features((features - self.center) / self.scale, offsets)
            @ self.weights
            + self.bias
        )
        return forward_backward(emissions, self.transitions, offsets)[0]


def add_neighbour_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next rows to each row.

    At a sequence boundary, the row itself replaces the missing neighbour. Two indicator columns mark these rows so that
    their weights act as start and end scores, which provide most of the signal for a text with one short line.
    """
    rows = np.arange(len(features))
    sizes = np.diff(offsets)
    prev_rows = np.maximum(rows - 1, np.repeat(offsets[:-1], sizes))
    next_rows = np.minimum(rows + 1, np.repeat(offsets[1:] - 1, sizes))
    return np.column_stack(
        [
            features,
            features[prev_rows],
            features[next_rows],
            prev_rows == rows,
            next_rows == rows,
        ]
    )


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each row's probability of label 1, the expected transition counts and the log partition function.

    All sequences advance together, sorted by descending length so that the active ones always form a prefix.
    """
    sizes = np.diff(offsets)
    order = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    first_rows = offsets[:-1][order]
    last_rows = offsets[1:][order] - 1
    unary = np.column_stack([np.zeros(len(emissions)), emissions])
    forward, backward = unary.copy(), unary.copy()
    for step, num_active in enumerate(
        np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0))), 1
    ):
        rows = first_rows[:num_active] + step
        forward[rows] += np.logaddexp(
            forward[rows - 1, :1] + transitions[0],
            forward[rows - 1, 1:] + transitions[1],
        )
        rows = last_rows[:num_active] - step
        backward[rows] += np.logaddexp(
            backward[rows + 1, :1] + transitions.T[0],
            backward[rows + 1, 1:] + transitions.T[1],
        )

    label_scores = forward + backward - unary
    log_z = np.logaddexp(label_scores[:, 0], label_scores[:, 1])
    pair_ends = np.delete(np.arange(len(emissions)), first_rows)
    pair_log_probs = (
        forward[pair_ends - 1, :, None]
        + transitions
        + backward[pair_ends, None, :]
        - log_z[pair_ends, None, None]
    )
    return (
        np.exp(label_scores[:, 1] - log_z),
        np.exp(pair_log_probs).sum(axis=0),
        float(log_z[first_rows].sum()),
    )


def fit(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood minus the L2 term `penalty * ||params||^2 / 2`."""
    center = np.zeros(features.shape[1])
    scale = np.ones(features.shape[1])
    if len(features):
        # Clamp the scale to avoid amplifying features that are nearly constant in the training data.
        center = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
    inputs = np.column_stack(
        [
            add_neighbour_features((features - center) / scale, offsets),
            np.ones(len(features)),
        ]
    )
    pair_ends = np.setdiff1d(np.arange(len(labels)), offsets)
    observed = np.append(
        np.bincount(2 * labels[pair_ends - 1] + labels[pair_ends], minlength=4),
        labels @ inputs,
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        marginals, transition_counts, log_z = forward_backward(
            inputs @ params[4:], params[:4].reshape(2, 2), offsets
        )
        loss = log_z - observed @ params + penalty * (params @ params) / 2
        return (
            loss,
            np.append(transition_counts, marginals @ inputs)
            - observed
            + penalty * params,
        )

    fitted = _minimise_lbfgs(compute_loss_and_gradient, np.zeros(len(observed)))
    return LinearChainCRF(
        center,
        scale,
        weights=fitted[4:-1],
        bias=fitted[-1],
        transitions=fitted[:4].reshape(2, 2),
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search, until the loss converges."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=20)
    while gradient.any():
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )

        while (trial := loss_fn(params + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        if loss - trial[0] <= 1e-7 * max(loss, 1):
            return params + direction
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
