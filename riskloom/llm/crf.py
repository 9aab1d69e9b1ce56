"""A linear-chain conditional random field (Lafferty, McCallum and Pereira 2001), vectorised over sequences.

Tokens with identical features share a *type*. A batch consists of each token's type and the offsets
of its sequences, which must be non-empty. Type 0 is the padding beyond either end of a sequence.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

# Relative offsets of the tokens whose features contribute to a token's label.
WINDOW = (-2, -1, 0, 1, 2)

_SEQUENCE_BATCH_SIZE = 2048
_FORBIDDEN_TRANSITION_SCORE = -1e4


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with parameters ``weights[window position, feature, label]`` and ``transitions[previous label, label]``.

    Label 0 is the start state of every sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, features: np.ndarray, types: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return the most likely labels using Viterbi. Row ``t`` of ``features`` lists the features of type ``t``."""
        scores = self.weights[:, features].sum(axis=2, dtype=np.float32)
        context = _context_window_types(types, bounds)
        transitions = self.transitions.astype(np.float32)
        labels = np.zeros(len(types), np.int8)
        for steps in _batch_time_steps(bounds):
            trellis = []
            for tokens, emissions in _emission_scores(scores, context, steps):
                if trellis:
                    path_scores = (
                        trellis[-1][:, None, : len(tokens)] + transitions[:, :, None]
                    ).max(axis=0)
                else:
                    path_scores = transitions[0][:, None]
                path_scores = path_scores + emissions.T
                trellis.append(path_scores - path_scores[0])
            best_labels = np.zeros(0, np.intp)
            for tokens, path_scores in zip(reversed(steps), reversed(trellis)):
                path_scores[:, : len(best_labels)] += transitions[:, best_labels]
                labels[tokens] = best_labels = path_scores.argmax(axis=0)
        return labels


def fit_crf(
    features: np.ndarray,
    types: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    allowed: np.ndarray,
    l2: float = 0.1,
    iterations: int = 80,
) -> LinearChainCRF:
    """Maximise the L2-regularised conditional likelihood of ``labels``, using only ``allowed`` transitions."""
    n_labels = len(allowed)
    n_features = features.max() + 1
    context = _context_window_types(types, bounds)

    def compute_feature_counts(
        marginals: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        """Return the feature and transition counts as a flat vector, given per-token label probabilities."""
        by_type = [
            [
                np.bincount(context_types, column, len(features))
                for column in marginals.T
            ]
            for context_types in context
        ]
        by_feature = np.zeros((n_features, len(WINDOW), n_labels))
        np.add.at(by_feature, features, np.moveaxis(by_type, 2, 0)[:, None])
        return np.append(by_feature.swapaxes(0, 1), transitions)

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        weights, transitions = np.split(parameters, [-allowed.size])
        transitions = np.where(
            allowed, transitions.reshape(allowed.shape), _FORBIDDEN_TRANSITION_SCORE
        )
        return LinearChainCRF(
            weights.reshape(len(WINDOW), n_features, n_labels), transitions
        )

    one_hot = np.eye(n_labels)[labels]
    prev_one_hot = np.roll(one_hot, 1, axis=0)
    prev_one_hot[bounds[:-1]] = np.eye(n_labels)[0]
    observed_counts = compute_feature_counts(one_hot, prev_one_hot.T @ one_hot)

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_partition, *expected = forward_backward(
            build_model(parameters), features, types, bounds
        )
        loss = log_partition + _dot(l2 / 2 * parameters - observed_counts, parameters)
        return (
            loss,
            compute_feature_counts(*expected) - observed_counts + l2 * parameters,
        )

    return build_model(
        _minimize_lbfgs(
            compute_loss_and_gradient, np.zeros_like(observed_counts), iterations
        )
    )


def forward_backward(
    model: LinearChainCRF, features: np.ndarray, types: np.ndarray, bounds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, per-token label marginals and expected transition counts."""
    scores = model.weights[:, features].sum(axis=2)
    context = _context_window_types(types, bounds)
    exp_transitions = np.exp(model.transitions)
    log_partition = 0.0
    marginals = np.zeros((len(types), len(exp_transitions)))
    transition_counts = np.zeros_like(exp_transitions)
    for steps in _batch_time_steps(bounds):
        alphas = [np.eye(len(exp_transitions))[np.zeros_like(steps[0])]]
        scaled_emissions = []
        for tokens, emissions in _emission_scores(scores, context, steps):
            max_emission = emissions.max(axis=1, keepdims=True)
            exp_emissions = np.exp(emissions - max_emission)
            alpha = alphas[-1][: len(tokens)] @ exp_transitions * exp_emissions
            scale = alpha.sum(axis=1, keepdims=True)
            log_partition += (np.log(scale) + max_emission).sum()
            alphas.append(alpha / scale)
            scaled_emissions.append(exp_emissions / scale)
        backward_message = np.ones((0, len(exp_transitions)))
        for step, tokens in reversed(list(enumerate(steps))):
            beta = np.ones_like(scaled_emissions[step])
            beta[: len(backward_message)] = backward_message
            marginals[tokens] = alphas[step + 1] * beta
            transition_counts += (
                alphas[step][: len(tokens)].T
                @ (scaled_emissions[step] * beta)
                * exp_transitions
            )
            backward_message = (scaled_emissions[step] * beta) @ exp_transitions.T
    return log_partition, marginals, transition_counts


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with a backtracking line search."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=20)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)) * step
            )
        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * _dot(
            gradient, direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threading overhead dominates for vectors this short."""
    return (left * right).sum()


def _context_window_types(types: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the type of each token's neighbour at every offset in the context window."""
    padding = max(map(abs, WINDOW))
    positions = np.arange(len(types)) + padding * np.repeat(
        np.arange(1, len(bounds)), np.diff(bounds)
    )
    padded = np.zeros(len(types) + padding * len(bounds), np.int32)
    padded[positions] = types
    return np.stack([padded[positions + offset] for offset in WINDOW])


def _batch_time_steps(bounds: np.ndarray) -> Iterator[list[np.ndarray]]:
    """Batch sequences longest first and yield each batch's token indices per time step, omitting ended sequences."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(order), _SEQUENCE_BATCH_SIZE):
        batch = order[batch_start : batch_start + _SEQUENCE_BATCH_SIZE]
        starts, n_active = bounds[batch], np.searchsorted(
            -lengths[batch], -np.arange(lengths[batch[0]])
        )
        yield [starts[:count] + step for step, count in enumerate(n_active.tolist())]


def _emission_scores(
    scores: np.ndarray, context: np.ndarray, steps: list[np.ndarray]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the token indices and per-label emission scores for each time step."""
    all_tokens = np.concatenate(steps)
    emissions = np.zeros((len(all_tokens), scores.shape[2]), scores.dtype)
    offset = 0
    for type_scores, context_types in zip(scores, context):
        emissions += type_scores.take(context_types[all_tokens], axis=0)
    for tokens in steps:
        yield tokens, emissions[offset : offset + len(tokens)]
        offset += len(tokens)
