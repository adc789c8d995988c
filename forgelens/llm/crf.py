"""A binary linear-chain conditional random field (CRF) over a batch of concatenated sequences."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from forgelens.llm.arrays import concat_ranges

# Probabilities saturate beyond this score, and larger scores would overflow in products.
_MAX_SCORE = 40.0
_LBFGS_HISTORY_SIZE = 10


@dataclass(frozen=True)
class Marginals:
    """Per-position probability of label 1, plus training statistics summed over all sequences."""

    positive: np.ndarray
    transitions: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class Crf:
    """CRF parameters: label 1 scores ``features @ weights``; ``transitions[a, b]`` scores a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> Marginals:
        """Run the forward-backward algorithm on sequences of the given lengths."""
        emission = np.column_stack(
            [np.ones(len(features)), np.exp(_clip_scores(features @ self.weights))]
        )
        transition = np.exp(_clip_scores(self.transitions))
        positions = concat_ranges(0, lengths)
        forward = _compute_forward_probabilities(emission, transition, positions)
        backward = _compute_forward_probabilities(
            emission[::-1], transition.T, concat_ranges(0, lengths[::-1])
        )[::-1]
        non_initial = np.flatnonzero(positions)
        incoming = np.ones_like(emission)
        incoming[non_initial] = forward[non_initial - 1] @ transition
        joint = incoming * backward
        total = joint.sum(axis=1, keepdims=True)
        return Marginals(
            (joint / total)[:, 1],
            transition * (forward[non_initial - 1].T @ (backward / total)[non_initial]),
            float(np.log((incoming * emission).sum(axis=1)).sum()),
        )


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -_MAX_SCORE, _MAX_SCORE)


def _compute_forward_probabilities(
    emission: np.ndarray, transition: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the label distribution at each position, given its sequence up to that position.

    This is a prefix product of 2×2 matrices, computed as a parallel scan. Each pass doubles the
    span covered at every position, so a sequence of a million lines takes twenty vectorised passes.
    """
    product = np.where(positions > 0, transition[:, :, None], 1.0) * emission.T
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        left = product[:, :, active - stride]
        right = product[:, :, active]
        combined = left[:, 0, None] * right[0] + left[:, 1, None] * right[1]
        product[:, :, active] = combined / combined.sum(axis=(0, 1))
        stride *= 2
        active = active[positions[active] >= stride]
    return (product[0] / product[0].sum(axis=0)).T


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> Crf:
    """Fit a CRF by maximising the L2-regularised conditional log-likelihood of 0/1 ``labels``."""
    non_initial = np.flatnonzero(concat_ranges(0, lengths))
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def build_crf(parameters: np.ndarray) -> Crf:
        return Crf(parameters[:-4], parameters[-4:].reshape(2, 2))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_crf(parameters)
        marginals = crf.marginals(features, lengths)
        label_score = labels @ _clip_scores(
            features @ crf.weights
        ) + transition_counts @ _clip_scores(crf.transitions.ravel())
        expected = np.concatenate(
            [marginals.positive @ features, marginals.transitions.ravel()]
        )
        loss = (
            marginals.log_partition
            - label_score
            + penalty * (parameters @ parameters) / 2
        )
        return loss, expected - observed + penalty * parameters

    return build_crf(_minimise_lbfgs(loss_and_gradient, np.zeros(len(observed))))


def _minimise_lbfgs(
    loss_fn: Callable, point: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Minimise a convex loss by L-BFGS with backtracking line search, to a relative ``tolerance``."""
    loss, gradient = loss_fn(point)
    history = []
    while gradient.any():
        step = _quasi_newton_step(gradient, history)
        while (trial := loss_fn(point + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        point, (loss, gradient) = point + step, trial
        if improvement <= tolerance * max(loss, 1.0):
            break
        if step @ grad_delta > 0:
            history = [*history, (step, grad_delta)][-_LBFGS_HISTORY_SIZE:]
    return point


def _quasi_newton_step(gradient: np.ndarray, history: list) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
