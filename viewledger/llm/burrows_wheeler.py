"""Find repeated windows in one shard of byte or word-code strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the Longest Common
Prefix Array Based on the Burrows-Wheeler Transform" (2013). LCP values are found in increasing order, so the search
can stop at a threshold.
"""

import numpy as np

from viewledger.llm.arrays import parent_indices, find_true_runs

# Symbol 0 is end padding, 1 terminates a string, and the rest are bytes or codes. Up to seven fit in one sort key.
SEPARATOR = 1
_MIN_SYMBOL_BITS, _KEY_BITS = 9, 63


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max(initial=0)).bit_length(), _MIN_SYMBOL_BITS)
    key_symbols = _KEY_BITS // symbol_bits
    padded = np.append(symbols, np.zeros(key_symbols, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(key_symbols):
        keys = keys << symbol_bits | padded[offset : offset + size]
    suffixes = np.argsort(keys)
    tied = np.arange(size)
    rank = np.zeros(size + 1, np.int32)
    prefix_len = key_symbols
    keys = keys[suffixes]
    rank_bits = size.bit_length()
    while len(tied):
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        rank[suffixes] = ranks = np.maximum.accumulate(tied * is_boundary[:-1]) + 1
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = ranks[still_tied] << rank_bits | rank.take(
            suffixes + prefix_len, mode="clip"
        )
        keys, suffixes = _sort_by_key(keys, suffixes, rank_bits)
        prefix_len *= 2
    order = np.empty(size, np.int64)
    order[rank[:-1] - 1] = np.arange(size)
    return order


def _sort_by_key(
    keys: np.ndarray, suffixes: np.ndarray, rank_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort rank-pair keys along with their suffixes.

    When both ranks and the suffix fit in one integer, they are sorted in packed form, which is several times faster.
    """
    if 3 * rank_bits > _KEY_BITS:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << rank_bits | suffixes
    packed.sort()
    return packed >> rank_bits, packed & ((1 << rank_bits) - 1)


def lcp_array(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at `threshold`.

    Suffixes that share a prefix form an interval. Each pass extends the previous pass's intervals backward by every
    preceding symbol. When an interval end is first reached, its LCP value is the prefix length before the extension.
    Only those intervals continue to the next pass.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    indices, (lf_mapping, prev_occurrence, next_occurrence) = np.arange(size), np.empty(
        (3, size), np.int32
    )
    lf_mapping[order] = indices
    first_column = bwt[order]
    # Give each separator its own interval so that matches cannot cross it.
    is_boundary = (np.diff(first_column, prepend=0) != 0) | (first_column == SEPARATOR)
    boundaries = np.append(np.flatnonzero(is_boundary), size).astype(np.int32)
    prev_occurrence[order[1:]], next_occurrence[order[:-1]] = order[:-1], order[1:]
    (
        prev_occurrence[order[boundaries[:-1]]],
        next_occurrence[order[boundaries[1:] - 1]],
    ) = (-1, size)

    starts = boundaries[:-1]
    ends = boundaries[1:]
    lcp = np.full(size + 1, threshold, np.int32)
    lcp[boundaries] = 0
    for length in range(1, threshold):
        widths = np.subtract(ends, starts, dtype=np.int64)
        rows = (ends - widths.cumsum()).repeat(widths)
        rows += indices[: len(rows)]
        starts = lf_mapping.take(
            rows.compress(prev_occurrence[rows] < starts.repeat(widths))
        )
        ends = (
            lf_mapping.take(rows.compress(next_occurrence[rows] >= ends.repeat(widths)))
            + 1
        )
        starts.sort()
        ends.sort()
        unvisited = lcp.take(ends) == threshold
        starts = starts.compress(unvisited)
        ends = ends.compress(unvisited)
        if not len(ends):
            break
        lcp.put(ends, length)
    return lcp[:-1]


def find_repeated_windows(
    data: np.ndarray, offsets: np.ndarray, copies: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of `width`-symbol windows that occur at least twice, counting string `i` `copies[i]` times.

    Return each run's string index, the start of its first window and the end of its last window.
    """
    symbols = np.insert(
        data.astype(np.promote_types(data.dtype, np.int16)) + SEPARATOR + 1,
        offsets[1:],
        SEPARATOR,
    )
    offsets = offsets + np.arange(len(offsets))
    string_ids = parent_indices(offsets)
    order = suffix_array(symbols)
    interval_ids = np.cumsum(lcp_array(symbols[order - 1], width) < width)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[order] = (
        np.bincount(interval_ids, copies[string_ids[order]])[interval_ids] > 1
    )
    starts, ends = find_true_runs(
        is_repeated & (np.arange(len(symbols)) + width < offsets[string_ids + 1]),
        offsets,
    )
    run_string_ids = string_ids[starts]
    return (
        run_string_ids,
        starts - offsets[run_string_ids],
        ends - 1 + width - offsets[run_string_ids],
    )
