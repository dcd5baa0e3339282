"""Two interpolated Kneser-Ney bigram models, one per class, with pooled counts for rare n-grams.

Independently estimated models differ by sampling noise on every word, and over a document that noise
outweighs the few informative n-grams. A token or bigram therefore keeps its per-class count only if it is
*discriminative* (the ``telling`` flag): substantially and significantly more frequent in one class. All others
use the count pooled over both classes, and both models ultimately back off to the shared continuation counts.

Count and probability arrays have one row per class.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

DISCOUNT = 0.75


class TokenCounts(NamedTuple):
    """Per-token counts of distinct preceding tokens (per class and overall) and of bigrams the token starts."""

    continuations: np.ndarray
    shared_continuations: np.ndarray
    as_context: np.ndarray
    telling: np.ndarray


class PairCounts(NamedTuple):
    """Sorted bigrams that have an explicit model entry. All other bigram counts go to the backoff mass."""

    previous: np.ndarray
    token: np.ndarray
    counts: np.ndarray
    telling: np.ndarray


@dataclass(frozen=True)
class BigramModels:
    """Log-probabilities in backoff form: the stored bigram probability, or else backoff weight times unigram."""

    pair_keys: np.ndarray
    log_pair: np.ndarray
    log_backoff: np.ndarray
    log_unigram: np.ndarray

    @classmethod
    def estimate(cls, tokens: TokenCounts, pairs: PairCounts) -> BigramModels:
        vocab_size = len(tokens.telling)
        shared = tokens.shared_continuations
        scaled = (
            tokens.continuations
            * shared.sum()
            / np.maximum(tokens.continuations.sum(axis=1, keepdims=True), 1)
        )
        counts = np.where(tokens.telling, scaled, shared)
        discounted = _apply_discount(counts) / np.maximum(
            counts.sum(axis=1, keepdims=True), 1
        )
        unigram = discounted + (1 - discounted.sum(axis=1, keepdims=True)) * (
            shared + 1
        ) / (shared.sum() + vocab_size)

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(pairs.previous, row, vocab_size) for row in values]
            )

        scale_factors = tokens.as_context.sum(axis=0) / np.maximum(tokens.as_context, 1)
        scaled = pairs.counts * scale_factors[:, pairs.previous]
        counts = np.where(
            pairs.telling | tokens.telling[pairs.token],
            scaled,
            pairs.counts.sum(axis=0),
        )
        pruned_counts = (tokens.as_context - sum_by_context(pairs.counts)).sum(axis=0)
        discounted = (
            _apply_discount(counts)
            / np.maximum(sum_by_context(counts) + pruned_counts, 1)[:, pairs.previous]
        )
        backoff = 1 - sum_by_context(discounted)
        bigram = discounted + backoff[:, pairs.previous] * unigram[:, pairs.token]
        return cls(
            pairs.previous * vocab_size + pairs.token,
            np.log(bigram),
            np.log(backoff),
            np.log(unigram),
        )

    def log_probabilities(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return log P(token | previous) under each class's model."""
        log_probs = self.log_backoff[:, previous] + self.log_unigram[:, tokens]
        keys = previous * self.log_unigram.shape[1] + tokens
        entry_indices = np.searchsorted(self.pair_keys, keys)
        matched = np.flatnonzero(np.append(self.pair_keys, -1)[entry_indices] == keys)
        log_probs[:, matched] = self.log_pair[:, entry_indices[matched]]
        return log_probs


def _apply_discount(counts: np.ndarray) -> np.ndarray:
    return np.maximum(counts - DISCOUNT, 0)
