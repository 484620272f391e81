"""Task-local operations on word shingle sets: construction, MinHash branching and Jaccard comparison."""

import numpy as np
import pandas as pd
import pyarrow as pa

from viewledger.llm.arrays import (
    hash_binaries,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    window_hashes,
)
from viewledger.llm.words import split_words


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and their offsets. Fewer than `width` words form one shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    hashes = np.insert(
        hash_binaries(words.distinct)[words.codes],
        np.repeat(words.offsets[1:], padding),
        0,
    )
    counts = np.maximum(lengths + padding - width + 1, 0)
    shingles = window_hashes(hashes, width)[
        concat_ranges(sizes_to_offsets(lengths + padding)[:-1], counts)
    ]
    offsets = sizes_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_distinct = np.ones(len(shingles) + 1, bool)
    is_distinct[1:-1] = shingles[1:] != shingles[:-1]
    is_distinct[offsets] = True
    return shingles[is_distinct[:-1]], sizes_to_offsets(is_distinct)[offsets]


def children(
    shingles: np.ndarray,
    offsets: np.ndarray,
    nodes: np.ndarray,
    fan_out: int,
    num_hashes: int,
) -> np.ndarray:
    """Return the `fan_out` children of `nodes[i]` that each non-empty set `i` is assigned to.

    Each branch of a node has its own `num_hashes` random permutations of the shingles, and a set's child id is derived
    from its MinHash under each. Two sets with Jaccard similarity J therefore collide on a branch with probability
    J ** num_hashes.
    """
    salted = mix64(shingles ^ np.repeat(mix64(nodes), np.diff(offsets)))
    permuted = np.empty_like(shingles)
    multipliers = (
        mix64(np.arange(1, fan_out * num_hashes + 1, dtype=np.uint64)) | 1
    ).reshape(fan_out, num_hashes)
    child_ids = np.repeat(nodes[:, None], fan_out, axis=1)
    for branch in range(fan_out):
        for multiplier in multipliers[branch]:
            min_hashes = np.minimum.reduceat(
                np.multiply(salted, multiplier, out=permuted), offsets[:-1]
            )
            child_ids[:, branch] = mix64(child_ids[:, branch] + min_hashes)
    return child_ids


def merge_similar_sets(
    shingles: np.ndarray, offsets: np.ndarray, labels: np.ndarray, min_percent: int
) -> np.ndarray:
    """Merge the cluster `labels` of all similar sets. Compares every pair that isn't already in the same cluster."""
    sizes, labels = np.diff(offsets), labels.copy()
    codes, uniques = pd.factorize(shingles)
    # A shingle unique to one set counts towards that set's size, but not towards any intersection.
    is_shared = np.bincount(codes)[codes] > 1
    shared_sizes = np.bincount(parent_indices(offsets)[is_shared], minlength=len(sizes))
    codes = codes[is_shared]
    starts = sizes_to_offsets(shared_sizes)
    candidates = np.flatnonzero(100 * shared_sizes >= min_percent * sizes)
    last_seen_in = np.full(len(uniques), -1)
    for next_idx, current in enumerate(candidates, 1):
        others = candidates[next_idx:][labels[candidates[next_idx:]] != labels[current]]
        if len(others):
            last_seen_in[codes[starts[current] : starts[current + 1]]] = current
            hits = (
                last_seen_in[codes[concat_ranges(starts[others], shared_sizes[others])]]
                == current
            )
            overlap = np.add.reduceat(
                hits, sizes_to_offsets(shared_sizes[others])[:-1], dtype=np.int64
            )
            similar = others[
                100 * overlap
                >= min_percent * (sizes[current] + sizes[others] - overlap)
            ]
            merged_labels = np.append(labels[similar], labels[current])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return labels
