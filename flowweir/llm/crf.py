"""A linear-chain conditional random field for BIO (begin, inside, outside) tagging (Lafferty et al., 2001).

Every token has the same number of active features, given as row indices into the weight matrix. Each sequence is
preceded by an implicit outside tag.
"""

import math
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
# Log-space mask that allows only the outside tag.
OUTSIDE_TAG_MASK = np.array([0.0, -np.inf, -np.inf])

BATCH_SIZE = 128
LEARNING_RATE = 0.5


class LinearChainCRF(NamedTuple):
    """CRF parameters, indexed as ``weights[feature, tag]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute emission scores per token and tag. The first axis of ``features`` indexes a token's features."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores


def viterbi(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Decode the most likely tags for a sequence of any length, assuming an outside tag before and after it.

    Decoding is vectorised across blocks of the sequence, so the loops take only about sqrt(length) iterations.
    The result is exact: the first pass scores each block for every pair of entry and exit tags.
    """
    length, num_tags = emissions.shape
    block_size = math.isqrt(length) + 1
    num_blocks = length // block_size + 1
    padded = np.concatenate(
        [emissions, np.tile(OUTSIDE_TAG_MASK, (num_blocks * block_size - length, 1))]
    )
    trellis = np.ascontiguousarray(
        padded.reshape(num_blocks, block_size, num_tags).transpose(1, 2, 0)
    )
    transition_scores = transitions[:, :, None]

    block_scores = transition_scores + trellis[0]
    for scores in trellis[1:]:
        block_scores = (block_scores[:, :, None] + transition_scores).max(
            axis=1
        ) + scores
    boundary_tags = _decode_boundary_tags(block_scores)

    trellis[0] += transitions[boundary_tags[:-1]].T
    for prev_scores, scores in zip(trellis, trellis[1:]):
        scores += (prev_scores[:, None] + transition_scores).max(axis=0)
    path = [boundary_tags[1:]]
    for scores in trellis[-2::-1]:
        path.append((scores + transitions[:, path[-1]]).argmax(axis=0))
    return np.array(path[::-1]).T.ravel()[:length]


def _decode_boundary_tags(block_scores: np.ndarray) -> np.ndarray:
    """Decode the initial entry tag and each block's exit tag from ``block_scores[entry_tag, exit_tag, block]``."""
    path_scores = [OUTSIDE_TAG_MASK]
    for block in block_scores.transpose(2, 0, 1):
        path_scores.append((path_scores[-1][:, None] + block).max(axis=0))
    boundary_tags = [path_scores.pop().argmax()]
    for block in block_scores.transpose(2, 0, 1)[::-1]:
        boundary_tags.append((path_scores.pop() + block[:, boundary_tags[-1]]).argmax())
    return np.array(boundary_tags[::-1])


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
    epochs: int = 6,
    weight_decay: float = 0.01,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-penalised likelihood with AdaGrad. ``offsets`` marks the sequence boundaries."""
    model = LinearChainCRF(
        np.zeros((num_features, len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    squared_grad_sums = [np.ones_like(params) for params in model]
    lengths = np.diff(offsets)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(lengths)), math.ceil(len(lengths) / BATCH_SIZE)
        ):
            positions = np.arange(lengths[batch].max())[:, None]
            token_mask = positions < lengths[batch]
            token_indices = (offsets[batch] + positions) * token_mask
            gradients = compute_gradients(
                model, features[:, token_indices], tags[token_indices], token_mask
            )
            for params, gradient, squared_grad_sum in zip(
                model, gradients, squared_grad_sums
            ):
                gradient += weight_decay * params
                squared_grad_sum += np.square(gradient)
                params -= LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def compute_gradients(
    model: LinearChainCRF,
    features: np.ndarray,
    tags: np.ndarray,
    token_mask: np.ndarray,
) -> LinearChainCRF:
    """Compute expected minus observed counts using forward-backward. Arrays are indexed by position, then sequence."""
    exp_transitions = np.exp(model.transitions)
    exp_emissions = np.exp(model.emissions(features))
    one_hot = np.eye(len(TAGS))
    forward = [one_hot[np.full(tags.shape[1], OUTSIDE)]]
    for factors in exp_emissions[:-1]:
        forward.append(_normalize_rows(forward[-1] @ exp_transitions * factors))
    backward = [np.ones_like(forward[0])]
    for factors, mask in zip(exp_emissions[:0:-1], token_mask[:0:-1]):
        backward.append(
            np.where(
                mask[:, None],
                _normalize_rows(backward[-1] * factors @ exp_transitions.T),
                1.0,
            )
        )

    alpha = np.array(forward)[token_mask]
    weighted_beta = (exp_emissions * np.array(backward[::-1]))[token_mask]
    pair_grads = alpha[:, :, None] * exp_transitions * weighted_beta[:, None, :]
    pair_grads /= pair_grads.sum(axis=(1, 2), keepdims=True)
    prev_tags = np.vstack([np.full(tags.shape[1], OUTSIDE), tags[:-1]])
    pair_grads[np.arange(len(pair_grads)), prev_tags[token_mask], tags[token_mask]] -= 1
    feature_ids = features[:, token_mask].ravel()
    weight_grads = [
        np.bincount(feature_ids, np.tile(grad, len(features)), len(model.weights))
        for grad in pair_grads.sum(axis=1).T
    ]
    return LinearChainCRF(np.column_stack(weight_grads), pair_grads.sum(axis=0))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
