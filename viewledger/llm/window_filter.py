"""A Bloom filter over the word windows of benchmark items, which rules out most texts that contain none."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from viewledger.llm.arrays import (
    hash_binaries,
    list_array,
    concat_ranges,
    mix64,
    window_hashes,
)
from viewledger.llm.words import LETTERS_AND_DIGITS, split_words

# Bits set per window. With one filter byte per byte of prose, this gives under one false positive per million words.
NUM_PROBES = 8


class WindowBloomFilter:
    """A fixed-size Bloom filter. It has no false negatives; overfilling it only raises the false positive rate."""

    def __init__(self, window: int, n_bytes: int):
        self._window = window
        self._bits = np.zeros(n_bytes, np.uint8)
        self._widths: set[int] = set()

    def add(self, items: pa.Array) -> None:
        """Add every sequence of `window` consecutive words in each item, or the whole item if it is shorter."""
        for width, keys in hash_item_windows(items, self._window):
            self._widths.add(width)
            for _ in range(NUM_PROBES):
                np.bitwise_or.at(self._bits, *self._places(keys))
                keys = mix64(keys)

    def merge(self, other: WindowBloomFilter) -> WindowBloomFilter:
        """Merge another filter of the same size into this one."""
        self._bits = self._bits | other._bits
        self._widths |= other._widths
        return self

    def may_occur_in(self, texts: pa.Array) -> pa.Array:
        """Return whether each text may contain a window. The result is independent of other texts in the batch."""
        is_candidate = np.zeros(len(texts), bool)
        for text_idx, _ in self._passing(texts):
            is_candidate[text_idx] = True
        return pa.array(is_candidate)

    def candidates_in(self, texts: pa.Array) -> pa.Array:
        """For each text, return the hashes of the word n-grams that may match a window."""
        empty = np.empty(0, np.int64), np.empty(0, np.uint64)
        text_idx, keys = map(np.concatenate, zip(empty, *self._passing(texts)))
        order = np.argsort(text_idx)
        return list_array(
            keys[order].view(np.int64),
            np.searchsorted(text_idx[order], np.arange(len(texts) + 1)),
        )

    def _passing(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each width, yield the text indices and hashes of the word n-grams that pass the filter."""
        word_hashes, offsets = _hash_words(texts)
        for width in self._widths:
            keys = hashes = window_hashes(word_hashes, width)
            starts = np.arange(len(keys))
            for _ in range(NUM_PROBES):
                byte_idx, bit_mask = self._places(keys)
                present = (self._bits[byte_idx] & bit_mask) > 0
                keys = mix64(keys[present])
                starts = starts[present]
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            in_bounds = starts + width <= offsets[text_idx + 1]
            yield text_idx[in_bounds], hashes[starts[in_bounds]]

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return ((keys >> 3) % len(self._bits)).view(np.int64), (1 << (keys & 7)).astype(
            np.uint8
        )


def hash_item_windows(items: pa.Array, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct window width in `items` with the hashes of the windows of that width."""
    word_hashes, offsets = _hash_words(items)
    lengths = np.diff(offsets)
    widths = np.minimum(lengths, window)
    for width in set(widths.tolist()) - {0}:
        mask = widths == width
        yield width, window_hashes(word_hashes, width)[
            concat_ranges(offsets[:-1][mask], lengths[mask] - width + 1)
        ]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, LETTERS_AND_DIGITS)
    return hash_binaries(words.distinct)[words.codes], words.offsets
