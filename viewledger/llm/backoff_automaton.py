"""An n-gram model restricted to one block of texts, represented as a weighted automaton with failure arcs.

The automaton follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models"
(2003). Smoothing follows MacKay and Peto, "A Hierarchical Dirichlet Language Model" (1995):

    P(w | h) = (count(h w) + strength * P(w | h without its oldest word)) / (count(h) + strength)
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from viewledger.llm.arrays import (
    split_ranges,
    sizes_to_offsets,
    concat_ranges,
    window_hashes,
)

# End-of-text token. It also precedes the first word and serves as its history.
BOUNDARY = 0
# Texts are split into lanes of at most this many tokens for vectorised scoring.
LANE_TOKENS = 256

_ROOT = 0


class TokenBlock(NamedTuple):
    """Texts concatenated into one token stream with a leading boundary token.

    `tokens` holds indices into `word_hashes`, and `sizes` holds the token count of each text.
    """

    word_hashes: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    training: np.ndarray

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of the n-grams that lie within a single text."""
        ends = np.flatnonzero(concat_ranges(2, self.sizes) >= n) + 1
        return ends, window_hashes(self.word_hashes[self.tokens], n)[ends - (n - 1)]

    def in_training(self) -> np.ndarray:
        """Return a mask of the stream positions that belong to the training set."""
        return np.append(False, np.repeat(self.training, self.sizes))


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one order, sorted by hash, each with its corpus count and one end position."""

    counts: np.ndarray
    ends: np.ndarray
    ending_at: np.ndarray

    @classmethod
    def locate(cls, block: TokenBlock, n: int, counts: np.ndarray) -> "Ngrams":
        positions, hashes = block.ngrams(n)
        # Unigrams have so many duplicates that hash-based factorisation is faster than a full sort.
        ngram_ids = (
            pd.factorize(hashes, sort=True)[0]
            if n == 1
            else np.unique(hashes, return_inverse=True)[1]
        )
        ends = np.empty(len(counts), np.int32)
        ending_at = np.full(len(block.tokens), -1, np.int32)
        ends[ngram_ids], ending_at[positions] = positions, ngram_ids
        if n == 1:
            ending_at[0] = ending_at[-1]
        return cls(counts, ends, ending_at)

    def count_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the corpus count of the n-gram ending at each position, or 0 if there is none."""
        return np.append(self.counts, 0)[self.ending_at[positions]]


class UnigramModel(NamedTuple):
    """Unigram model of the training tokens, with additive smoothing and one bucket for out-of-vocabulary words."""

    total: int
    distinct: int
    pseudocount: float

    def probability(self, counts: np.ndarray) -> np.ndarray:
        return (counts + self.pseudocount) / (
            self.total + self.pseudocount * (self.distinct + 1)
        )


def leave_one_out_log_likelihoods(
    block: TokenBlock,
    orders: Sequence[Ngrams],
    unigrams: UnigramModel,
    strengths: Sequence[float],
) -> list[float]:
    """Return the leave-one-out log-likelihood of the block's training tokens for each smoothing strength."""
    positions = np.flatnonzero(block.in_training())
    unigram_probability = unigrams.probability(orders[0].count_at(positions) - 1)
    loo_counts = []
    for lower, higher in zip(orders, orders[1:]):
        counts = higher.count_at(positions)
        loo_counts.append(
            (
                np.maximum(counts - 1.0, 0),
                np.where(counts > 0, lower.count_at(positions - 1) - 1.0, 0),
            )
        )
    log_likelihoods = []
    for strength in strengths:
        probability = unigram_probability
        for count, history_count in loo_counts:
            probability = (count + strength * probability) / (history_count + strength)
        log_likelihoods.append(float(np.log(probability).sum()))
    return log_likelihoods


class BackoffAutomaton:
    """Weighted automaton with a state per history and an arc per n-gram seen in training.

    Failure arcs back off to a shorter history by dropping the oldest word.
    """

    def __init__(
        self,
        block: TokenBlock,
        orders: Sequence[Ngrams],
        unigrams: UnigramModel,
        strength: float,
    ):
        self._labels = len(block.word_hashes)
        self._memory = len(orders) - 1
        state_offsets = 1 + sizes_to_offsets(
            np.array([len(ngrams.counts) for ngrams in orders])
        )
        arcs = []
        failure_arcs = [(np.array([_ROOT]), np.zeros(1))]
        for depth, (counts, ends, _) in enumerate(orders):
            if depth == 0:
                source = backoff_state = np.full(len(counts), _ROOT)
                probability = unigrams.probability(counts)
            else:
                history = orders[depth - 1].ending_at[ends - 1]
                suffix = orders[depth - 1].ending_at[ends]
                source = state_offsets[depth - 1] + history
                backoff_state = state_offsets[depth - 1] + suffix
                probability = (counts + strength * probability[suffix]) / (
                    orders[depth - 1].counts[history] + strength
                )
            target = backoff_state
            if depth < self._memory:
                target = np.where(
                    counts > 0, state_offsets[depth] + np.arange(len(counts)), _ROOT
                )
                failure_arcs.append(
                    (backoff_state, np.log10(strength / (counts + strength)))
                )
            # The root also has arcs for out-of-vocabulary words, so backoff always terminates.
            mask = (counts > 0) | (depth == 0)
            arcs.append(
                (
                    (source * self._labels + block.tokens[ends])[mask],
                    target[mask],
                    np.log10(probability[mask]),
                )
            )
        keys, self._targets, self._weights = map(np.concatenate, zip(*arcs))
        self._arcs = pd.Index(keys)
        self._failure_targets, self._failure_weights = map(
            np.concatenate, zip(*failure_arcs)
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the new states and summed weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self._arcs.get_indexer(
                states[pending] * self._labels + tokens[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return states, weights

    def score(self, block: TokenBlock) -> np.ndarray:
        """Compute each text's log10 probability in a single left-to-right pass.

        A state depends only on the last few tokens, so each lane initialises its state from the tokens preceding it.
        """
        text_offsets = sizes_to_offsets(block.sizes)[:-1]
        text_ids, starts, sizes = split_ranges(
            text_offsets + 1, block.sizes, LANE_TOKENS
        )
        states = np.full(len(starts), _ROOT)
        log_probs = np.zeros(len(starts))
        for offset in range(-self._memory, sizes.max()):
            lanes = np.flatnonzero(
                (offset < sizes) & (starts + offset >= text_offsets[text_ids])
            )
            states[lanes], weights = self.step(
                states[lanes], block.tokens[starts[lanes] + offset]
            )
            if offset >= 0:
                log_probs[lanes] += weights
        return np.bincount(text_ids, log_probs)
