"""A linear-chain conditional random field (CRF) that labels lines as good or bad.

A label sequence scores ``weights . features + bias`` for each good line, plus ``coupling`` for each
pair of adjacent lines with the same label (Lafferty, McCallum and Pereira, 2001).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from squadledger.llm.line_features import LineBatch

_MAX_LOG_ODDS = 30.0
_PERTURBATION = 1e-4
_MIN_SCALE = 0.02


class ChainModel(NamedTuple):
    """CRF parameters. Without weights, the model predicts a probability of 0.5 for every line."""

    weights: np.ndarray | None = None
    bias: float = 0.0
    coupling: float = 0.0

    def good_lines(self, lines: LineBatch) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        if self.weights is None:
            return np.full(len(lines.lengths), 0.5)
        unary = lines.with_neighbours() @ self.weights + self.bias
        return compute_marginals(unary, self.coupling, lines)[0]


def compute_marginals(
    unary: np.ndarray, coupling: float, lines: LineBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get P(good) per line and P(same label) per adjacent pair."""
    unary = np.clip(unary, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    has_previous = ~lines.is_first()
    pairwise = coupling * has_previous
    max_lines = lines.per_document.max()
    forward = _forward_log_odds(unary, pairwise, max_lines)
    backward = _forward_log_odds(unary[::-1], np.roll(pairwise, -1)[::-1], max_lines)[
        ::-1
    ]
    left = np.roll(forward, 1)[has_previous]
    right = backward[has_previous]
    same_label_log_odds = (
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return _sigmoid(forward + backward - unary), _sigmoid(same_label_log_odds)


def _forward_log_odds(
    unary: np.ndarray, pairwise: np.ndarray, max_lines: int
) -> np.ndarray:
    """Compute the log odds that each line is good, given that line and the preceding ones.

    Uses a parallel prefix scan over 2x2 matrix products, so a million-line document needs only
    twenty vectorized steps. A pairwise score of 0 resets the chain at a document boundary.
    """
    same_label_weight = np.exp(pairwise)
    odds = np.exp(unary)
    products = np.array(
        [[same_label_weight, odds], [np.ones_like(odds), same_label_weight * odds]]
    )
    stride = 1
    while stride < max_lines:
        combined = np.einsum(
            "ijn,jkn->ikn", products[..., :-stride], products[..., stride:]
        )
        products[..., stride:] = combined / combined.sum(axis=(0, 1))
        stride *= 2
    bad, good = products.sum(axis=0)
    return np.log(good / bad)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_chain_crf(
    lines: LineBatch, labels: np.ndarray, n_steps: int = 100, l2_penalty: float = 1e-3
) -> ChainModel:
    """Fit the CRF to document-level labels, treating line labels as latent variables.

    The loss is the cross-entropy of the length-weighted marginals, which are the reported scores.
    It is minimized with resilient propagation (Rprop): each parameter's step size grows while the
    sign of its gradient is unchanged.
    """
    features = lines.with_neighbours()
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), _MIN_SCALE)
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(features))])

    params = np.zeros(design_matrix.shape[1] + 1)
    step_size = np.full_like(params, 0.02)
    prev_sign = np.zeros_like(params)
    for _ in range(n_steps):
        sign = np.sign(
            loss_gradient(params, design_matrix, lines, labels) + l2_penalty * params
        )
        step_size = np.minimum(
            step_size * np.where(sign * prev_sign < 0, 0.5, 1.2), 0.3
        )
        params = params - sign * step_size
        prev_sign = sign

    weights = params[:-2] / scale
    bias = params[-2]
    coupling = params[-1]
    return ChainModel(weights, bias - mean @ weights, coupling)


def loss_gradient(
    params: np.ndarray, design_matrix: np.ndarray, lines: LineBatch, labels: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the mean loss with respect to the weights, followed by the coupling.

    Takes a finite difference of the marginals after perturbing the unary scores along the loss
    gradient (Domke, "Implicit Differentiation by Perturbation", 2010).
    """
    unary = design_matrix @ params[:-1]
    coupling = params[-1]
    p_good, p_same = compute_marginals(unary, coupling, lines)
    quality = np.clip(lines.average(p_good), 1e-4, 1 - 1e-4)
    grad_quality = (quality - labels) / (quality * (1 - quality)) / len(labels)
    grad_marginal = np.repeat(grad_quality, lines.per_document) * lines.weights()
    eps = _PERTURBATION / max(np.abs(grad_marginal).max(), 1e-12)
    p_good_eps, p_same_eps = compute_marginals(
        unary + eps * grad_marginal, coupling, lines
    )
    return (
        np.append((p_good_eps - p_good) @ design_matrix, (p_same_eps - p_same).sum())
        / eps
    )
