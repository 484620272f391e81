"""Vectorized SentencePiece BPE encoding and decoding for batches of texts, using flat NumPy arrays.

Pieces never cross word boundaries, so the words in a batch are deduplicated and processed together. Each pass merges
the best-ranked pair in every word, taking the leftmost on ties. Words with no mergeable pair leave the working arrays.
"""

import heapq
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from viewledger.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from viewledger.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)

# Each merge costs one pass, so longer words are merged individually with a heap. The result is the same.
LONG_WORD_THRESHOLD = 256

_NO_PAIR = 2**30
_SPACE = ord(" ")
# Control pieces separate adjacent byte pieces, so decoding marks them with a sentinel byte that never occurs in UTF-8.
_CONTROL_MARK = b"\xff"
_OTHER_INVALID_BYTE = b"\xfe"
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Encoder:
    """BPE encoder. A symbol is a piece id or, for an out-of-vocabulary character, vocabulary size plus code point."""

    def __init__(self, model: PieceModel):
        piece_to_id = {
            piece: id_
            for id_, piece in enumerate(model.pieces)
            if model.kinds[id_] == NORMAL
        }
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in piece_to_id):
            raise ValueError("the model has pieces that span several words")
        self._size = len(model.pieces)
        self._begin_id = model.begin_id
        self._end_id = model.end_id
        self._byte_ids = np.array(
            [model.pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._characters = np.array(
            [(ord(piece), id_) for piece, id_ in piece_to_id.items() if len(piece) == 1]
        ).T

        symbols = {
            char: self._size + ord(char) for piece in piece_to_id for char in piece
        } | piece_to_id
        pairs = [
            (symbols[piece[:split]] << 32 | symbols[piece[split:]], id_)
            for piece, id_ in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        self._pair_keys, self._merged = np.array(pairs).T
        ranks = np.unique(-np.array(model.scores), return_inverse=True)[1]
        self._ranks = np.append(ranks[self._merged], _NO_PAIR)

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self._pair_keys)

    @cached_property
    def _merge_of(self) -> dict[int, tuple[int, int]]:
        return dict(
            zip(
                self._pair_keys.tolist(),
                zip(self._ranks.tolist(), self._merged.tolist()),
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids, including the BOS and EOS ids."""
        words, word_offsets = _split_before_spaces(texts)
        symbols, offsets = self._with_byte_fallback(
            *self._merge(*self._characters_of(words.dictionary))
        )
        word_indices = words.indices.to_numpy()
        sizes = np.diff(offsets)[word_indices]
        ids = symbols[concat_ranges(offsets[word_indices], sizes)]
        text_offsets = sizes_to_offsets(sizes)[word_offsets]
        ids = np.insert(
            ids,
            np.repeat(text_offsets, 2)[1:-1],
            np.tile([self._begin_id, self._end_id], len(texts)),
        )
        return list_array(
            ids.astype(np.int32), text_offsets + 2 * np.arange(len(text_offsets))
        )

    def _characters_of(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(
            data.tobytes().decode().replace(" ", SPACE_MARK).encode("utf-32-le"), "<u4"
        )
        vocab_code_points, vocab_ids = self._characters
        indices = pd.Index(vocab_code_points).get_indexer(code_points.astype(np.int64))
        return (
            np.where(indices >= 0, vocab_ids[indices], self._size + code_points),
            sizes_to_offsets(data & 0xC0 != 0x80)[offsets],
        )

    def _merge(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges until no mergeable pair remains. Each finished word is buffered at its original offset."""
        sizes = np.diff(offsets)
        output = np.empty_like(symbols)
        output_sizes = np.empty_like(sizes)
        for word in np.flatnonzero(sizes > LONG_WORD_THRESHOLD):
            merged = self._merge_long_word(
                symbols[offsets[word] : offsets[word + 1]].tolist()
            )
            output[offsets[word] : offsets[word] + len(merged)], output_sizes[word] = (
                merged,
                len(merged),
            )

        active_words = np.flatnonzero(sizes <= LONG_WORD_THRESHOLD)
        symbols = symbols[np.repeat(sizes <= LONG_WORD_THRESHOLD, sizes)]
        sizes = sizes[active_words]
        while len(active_words):
            bounds = sizes_to_offsets(sizes)
            pairs = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            pairs[bounds[1:] - 1] = -1
            best = np.minimum.reduceat(
                self._ranks[pairs] << 32 | np.arange(len(symbols)), bounds[:-1]
            )
            can_merge = best >> 32 != _NO_PAIR
            positions = best[can_merge] & 0xFFFFFFFF
            keep_mask = np.repeat(can_merge, sizes)

            output[
                concat_ranges(offsets[active_words[~can_merge]], sizes[~can_merge])
            ] = symbols[~keep_mask]
            output_sizes[active_words[~can_merge]] = sizes[~can_merge]
            symbols[positions], keep_mask[positions + 1] = (
                self._merged[pairs[positions]],
                False,
            )
            symbols = symbols[keep_mask]
            active_words = active_words[can_merge]
            sizes = sizes[can_merge] - 1
        return output[concat_ranges(offsets[:-1], output_sizes)], sizes_to_offsets(
            output_sizes
        )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        sentinel = -1
        symbols = [sentinel, *symbols, sentinel]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        heap = []

        def push_candidate(left: int) -> None:
            pair = symbols[left] << 32 | symbols[next_idx[left]]
            if pair in self._merge_of:
                heapq.heappush(heap, (self._merge_of[pair][0], left, pair))

        for left in range(1, len(symbols) - 2):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if symbols[left] << 32 | symbols[right] == pair:
                symbols[left], symbols[right] = self._merge_of[pair][1], sentinel
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol != sentinel]

    def _with_byte_fallback(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace out-of-vocabulary characters with the byte pieces of their UTF-8 encoding."""
        is_oov = symbols >= self._size
        sizes = np.ones(len(symbols), np.int64)
        code_points = symbols[is_oov] - self._size
        sizes[is_oov] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        ids = np.repeat(symbols, sizes)
        utf8_bytes = code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(is_oov, sizes)] = self._byte_ids[
            np.frombuffer(utf8_bytes, np.uint8)
        ]
        return ids, sizes_to_offsets(sizes)[offsets]


def _split_before_spaces(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Add a dummy prefix space to each non-empty text, then split it into words that keep their leading spaces."""
    prefixed = [
        " " + _decode_utf8(text).replace(SPACE_MARK, " ") if text else ""
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    data, offsets = flatten_bytes(pa.array(prefixed, pa.large_string()))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return binary_array(data, bounds).dictionary_encode(), np.searchsorted(
        bounds, offsets
    )


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, emitting one replacement character per invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", raw.decode(errors="surrogateescape"))


class Decoder:
    def __init__(self, model: PieceModel):
        def piece_to_bytes(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[1:-1], 16)]).replace(
                    _CONTROL_MARK, _OTHER_INVALID_BYTE
                )
            if kind == CONTROL:
                return _CONTROL_MARK
            return (
                model.unknown_text
                if kind == UNKNOWN
                else piece.replace(SPACE_MARK, " ")
            ).encode()

        self._surfaces = pa.array(
            map(piece_to_bytes, model.pieces, model.kinds), pa.large_binary()
        )
        self._unknown_id = model.kinds.index(UNKNOWN)
        self._is_control = np.array(model.kinds) == CONTROL
        self._opens_word = np.array(
            [piece.startswith(SPACE_MARK) for piece in model.pieces]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text, stripping the dummy prefix space."""
        ids, offsets = flatten_lists(id_lists)
        ids = np.where(
            (0 <= ids) & (ids < len(self._surfaces)), ids, self._unknown_id
        ).astype(np.int32)
        non_control = np.flatnonzero(~self._is_control[ids])
        text_indices, first_indices = np.unique(
            parent_indices(offsets)[non_control], return_index=True
        )
        has_prefix = np.zeros(len(id_lists), bool)
        has_prefix[text_indices] = self._opens_word[ids[non_control[first_indices]]]
        joined = pc.binary_join(
            list_array(self._surfaces.take(ids), offsets),
            pa.scalar(b"", pa.large_binary()),
        )
        decoded = (
            "".join(map(_decode_utf8, raw.split(_CONTROL_MARK)))
            for raw in joined.to_pylist()
        )
        return pa.array(
            [
                text[prefix_len:]
                for text, prefix_len in zip(decoded, has_prefix.tolist())
            ],
            pa.string(),
        )
