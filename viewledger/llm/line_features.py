"""Line-level features for the quality classifier. None of them depend on a language's vocabulary."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from viewledger.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    window_hashes,
)
from viewledger.llm.words import split_words

# Byte classes whose relative frequencies are used as features. All other bytes fall into one extra class.
BYTE_CLASSES = {
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "spaces": b" \t\v\f\r",
    "stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "separators": b"|/\\<>",
    "symbols": b"#$%&*+=@^_`~{}[]",
}
FEATURES = (
    *BYTE_CLASSES,
    "length",
    "word_length",
    "distinct_words",
    "distinct_triples",
    "ends_sentence",
)


class LineFeatures(NamedTuple):
    """The `features`, byte `sizes` and line `numbers` of non-blank lines, with per-text `offsets` into them."""

    features: np.ndarray
    sizes: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    lines_by_text = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    lines = lines_by_text.flatten()
    line_counts = lines_by_text.value_lengths().to_numpy()
    (data, offsets), words = flatten_bytes(lines), split_words(lines)
    has_words = np.diff(words.offsets) > 0
    sizes = np.diff(offsets)[has_words]
    word_counts = np.diff(words.offsets)[has_words]
    line_indices = parent_indices(words.offsets)

    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    n_classes = len(BYTE_CLASSES) + 1
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    class_counts = np.bincount(
        parent_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(lines) * n_classes,
    ).reshape(-1, n_classes)

    def distinct_ngram_ratio(n: int) -> np.ndarray:
        """Return 1 - (duplicate n-grams / words) for each line. Lines with fewer than `n` words have no duplicates."""
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - n + 1, 0)
        )
        ngram_keys = np.sort(
            line_indices[starts] << 32
            | (window_hashes(words.codes, n)[starts] >> 32).astype(np.int64)
        )
        return (
            1
            - np.bincount(
                ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 32,
                minlength=len(lines),
            )[has_words]
            / word_counts
        )

    last_bytes = data[words.ends[words.offsets[1:][has_words] - 1] - 1]
    features = np.column_stack(
        [
            np.sqrt(class_counts[has_words, :-1] / sizes[:, None]),
            np.log(sizes),
            np.log(sizes / word_counts),
            distinct_ngram_ratio(1),
            distinct_ngram_ratio(3),
            np.isin(last_bytes, list(b".!?\"')")),
        ]
    )
    return LineFeatures(
        features,
        sizes,
        concat_ranges(0, line_counts)[has_words],
        sizes_to_offsets(has_words)[sizes_to_offsets(line_counts)],
    )
