"""NumPy and Arrow utilities for ragged arrays, where sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(starts[i], starts[i] + sizes[i])` for all `i`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def split_ranges(
    starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `max_size` and return each chunk's range index, start and size."""
    num_chunks = -(-sizes // max_size)
    range_ids = np.repeat(np.arange(len(sizes)), num_chunks)
    chunk_offsets = concat_ranges(0, num_chunks) * max_size
    return (
        range_ids,
        starts[range_ids] + chunk_offsets,
        np.minimum(sizes[range_ids] - chunk_offsets, max_size),
    )


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into similarly sized slices. A slice exceeds `target_size` by at most its last row."""
    offsets = sizes_to_offsets(sizes + 1)
    split_points = np.linspace(0, offsets[-1], -(-offsets[-1] // target_size) + 1)
    return (
        slice(start, end)
        for start, end in pairwise(
            np.unique(np.searchsorted(offsets, split_points)).tolist()
        )
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_binaries(binaries: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, binaries.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(binaries),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values in O(log width) passes."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    hashes = values = values.astype(np.uint64, copy=False)
    span = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_MULTIPLIER, span, 2**64))
            + hashes[span:]
        )
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + values[span:]
            span += 1
    return mix64(hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def pack_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouping bytes by significance so that small values take a byte or less."""
    return zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack_integers(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).reshape(-1).view("<u8").astype(dtype)
