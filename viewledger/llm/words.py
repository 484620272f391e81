"""Split a batch of texts into lowercase words without allocating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from viewledger.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    find_true_runs,
)

# Lookup tables of word bytes. The first excludes ASCII whitespace; the second also ASCII controls and punctuation.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class TokenizedTexts(NamedTuple):
    """All words in order, dictionary-encoded as `codes` into `distinct`, with byte ranges in the concatenated texts."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TokenizedTexts:
    """Split each text into maximal runs of `word_bytes`, lowercasing A-Z. Null text has no words."""
    data, offsets = flatten_bytes(texts)
    is_word_byte = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
    starts, ends = find_true_runs(is_word_byte, offsets)
    lowercased = np.frombuffer(data[is_word_byte].tobytes().lower(), np.uint8)
    encoded = binary_array(
        lowercased, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
