"""A linear-chain conditional random field (Lafferty et al., 2001) with binary tags.

The score of a tag sequence is the sum of the feature weights of its positive tokens, plus
`coupling` for each adjacent positive pair. With two tags, this single parameter can represent any
transition matrix. Texts are concatenated into one chain, separated by always-negative tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from feedloom.llm.descent import optimise_with_adam

_STEM_LENGTHS = range(4, 8)
_MAX_SCORE = 30.0


def extract_features(word: str) -> list[str]:
    """Return a lower-case word's features: the word with a trailing space, and its prefixes."""
    return [
        f"{word} ",
        *(word[:length] for length in _STEM_LENGTHS if length <= len(word)),
    ]


def build_feature_table(
    words: Iterable[str],
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the distinct feature names and parallel arrays of word and feature indices."""
    vocab: dict[str, int] = {}
    word_features = [
        [vocab.setdefault(name, len(vocab)) for name in extract_features(word)]
        for word in words
    ]
    word_ids = np.repeat(np.arange(len(word_features)), list(map(len, word_features)))
    return (
        list(vocab),
        word_ids,
        np.fromiter(chain.from_iterable(word_features), np.int64),
    )


@dataclass(frozen=True)
class CrfTagger:
    """The parameters of a fitted CRF."""

    weights: dict[str, float]
    bias: float
    coupling: float

    def odds(self, word: str) -> float:
        """Return the odds that a word is positive, given that its neighbours are negative."""
        score = sum(
            map(self.weights.get, extract_features(word.lower()), repeat(0.0)),
            self.bias,
        )
        return math.exp(min(score, _MAX_SCORE))


def compute_marginals(
    odds: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the positive-tag marginals of each token and adjacent pair by forward-backward."""
    pair_potential = math.exp(coupling)
    forward_odds = odds * _forward_messages(odds, pair_potential)
    backward_messages = _forward_messages(odds[::-1], pair_potential)[::-1]
    marginal_odds = forward_odds * backward_messages
    left = forward_odds[:-1]
    right = (odds * backward_messages)[1:]
    joint = left * right * pair_potential
    return marginal_odds / (1 + marginal_odds), joint / (1 + left + right + joint)


def fit_tagger(
    passages: Sequence[Sequence[tuple[str, bool]]],
    l2_penalty: float = 0.1,
    steps: int = 60,
) -> CrfTagger:
    """Fit a CRF to passages of tagged lower-case words by L2-regularised maximum likelihood."""
    tokens = list(chain.from_iterable([*passage, ("", False)] for passage in passages))
    tags = np.array([tag for _, tag in tokens], float)
    if not tags.any():
        return CrfTagger({}, -_MAX_SCORE, 0.0)

    vocab: dict[str, int] = {"": 0}
    token_ids = np.array([vocab.setdefault(word, len(vocab)) for word, _ in tokens])
    feature_names, word_ids, feature_ids = build_feature_table(vocab)
    weights = np.zeros(len(feature_names))
    global_params = np.array([math.log(tags.mean()), 0.0])

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        bias, coupling = global_params
        odds = np.exp(
            np.minimum(np.bincount(word_ids, weights[feature_ids]) + bias, _MAX_SCORE)
        )
        odds[0] = 0
        token_marginals, pair_marginals = compute_marginals(odds[token_ids], coupling)
        residuals = np.bincount(token_ids, token_marginals - tags)
        grad_coupling = (
            pair_marginals.sum() - tags[:-1] @ tags[1:] + l2_penalty * coupling
        )
        grad_weights = (
            np.bincount(feature_ids, residuals[word_ids]) + l2_penalty * weights
        )
        return grad_weights, np.array([residuals.sum(), grad_coupling])

    optimise_with_adam((weights, global_params), compute_gradients, steps, rate=0.4)
    nonzero_weights = {
        name: weight
        for name, weight in zip(feature_names, weights.round(2).tolist())
        if weight
    }
    return CrfTagger(nonzero_weights, *global_params.tolist())


def _forward_messages(odds: np.ndarray, pair_potential: float) -> np.ndarray:
    """Return the factor by which all preceding tokens scale each token's odds.

    The chain is split into blocks to vectorise the recursion. The first pass computes each block's
    transfer matrix, which gives the exact incoming messages; the second computes those within blocks.
    """
    block_size = math.isqrt(len(odds)) + 1
    blocked_odds = (
        np.pad(odds, (0, -len(odds) % block_size)).reshape(-1, block_size).T.copy()
    )
    to_neg, to_pos = np.eye(2)[:, :, None]
    for step_odds in blocked_odds:
        weighted = to_pos * step_odds
        to_neg, to_pos = to_neg + weighted, to_neg + pair_potential * weighted
        scale = to_neg[0] + to_neg[1]
        to_neg, to_pos = to_neg / scale, to_pos / scale

    incoming = [1.0]
    for neg_to_neg, pos_to_neg, neg_to_pos, pos_to_pos in np.vstack(
        [to_neg, to_pos]
    ).T.tolist():
        incoming.append(
            (neg_to_pos + incoming[-1] * pos_to_pos)
            / (neg_to_neg + incoming[-1] * pos_to_neg)
        )

    messages = np.empty_like(blocked_odds)
    message = np.array(incoming[:-1])
    for position, step_odds in enumerate(blocked_odds):
        messages[position] = message
        weighted = message * step_odds
        message = (1 + pair_potential * weighted) / (1 + weighted)
    return messages.T.ravel()[: len(odds)]
