"""Exact substring deduplication: remove every long byte string that occurs more than once in a corpus.

A suffix array of the whole corpus doesn't fit on one machine, so windows are partitioned into small shards such that
equal windows land in the same shard. A window's anchor (its minimizer) is the minimum hash of the shorter substrings
inside it, and adjacent windows with the same anchor are grouped into a chunk (a `piece` in the schema). A chunk whose
anchor occurs only once can't contain a repeat and is filtered out; identical chunks are shuffled once, with their
count. The remaining chunks are indexed per shard (see `burrows_wheeler`).

A skewed anchor with too many distinct chunks, such as the boundary of a common passage, is recursively repartitioned
by longer anchors. The recursion ends at the latest when the anchor is the whole window, as its chunks are then equal.

Repeated passages are found in the same way, with words as the symbols. Offsets and sizes are in bytes either way.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    split_ranges,
    flatten_bytes,
    hash_binaries,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
    window_hashes,
    window_minima,
)
from viewledger.llm.burrows_wheeler import find_repeated_windows
from viewledger.llm.frames import (
    make_arrow_udf,
    let,
    text_or_empty,
    with_lookup,
    written_steps,
)
from viewledger.llm.words import split_words
from viewledger.sources.scratch import ScratchSpace, keep

# Target size of one suffix array, and the maximum number of bytes that a single anchor may add to it.
SHARD_BYTES = 1 << 18
ANCHOR_BYTES = 1 << 20
# Each level of recursive repartitioning divides the number of candidate anchors per window by this factor.
NARROWING = 7

# Join keys of two hashes each: id and content hash for a document, anchor and content hash for a chunk.
_TEXT = ["id", "digest"]
_PIECE = ["anchor", "piece"]


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove each byte covered by a substring of `min_bytes` UTF-8 bytes that also occurs elsewhere in the corpus.

    Matches never cross documents, but may overlap and lie in the same document. All occurrences are removed, including
    the first. Adds `n_bytes`, `spans` (the maximal removed byte ranges as `start` and exclusive `end`), `n_removed`
    and `kept_bytes`. The last is binary because a span may end inside a multi-byte character.

    Byte matching misses a copied passage if its words are short or its lines were rewrapped. With `passage_words`, a
    second search flags every repeated sequence of that many words, ignoring whitespace and ASCII case. It removes
    nothing more, but adds `passages` (the maximal flagged ranges, in the format of `spans`) and `n_passage_bytes`.

    Null text is treated as empty, and text shorter than `min_bytes` is unchanged. Every row is a separate document
    regardless of its id, so duplicate rows match each other. Existing columns with the output names are replaced.
    Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    searches = {"spans": (_read_byte_symbols, min_bytes)}
    if passage_words is not None:
        if passage_words < 1:
            raise ValueError("passage_words must be positive")
        searches["passages"] = (_read_word_symbols, passage_words)
    data = text_or_empty().cast("binary")
    key_cols = [F.xxhash64("doc_id").alias("id"), F.xxhash64(data).alias("digest")]
    with written_steps(docs.sparkSession) as scratch:
        texts = docs.select(
            *key_cols, F.lit(1).cast("long").alias("copies"), data.alias("data")
        )
        results = []
        for name, (read, width) in searches.items():
            runs = _find_repeated_runs(texts, read, width, width - width // 4, scratch)
            results.append(runs.select(*_TEXT, F.struct("start", "end").alias(name)))
        runs = reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            results,
        )
        runs = keep(
            runs.groupBy(_TEXT).agg(
                *(F.sort_array(F.collect_set(name)).alias(name) for name in searches)
            )
        )

    def build_fields(match: Column) -> Column:
        return _remove_spans(
            data, match.spans, _passage_fields(match.passages) if passage_words else []
        )

    return with_lookup(
        docs,
        F.struct(*key_cols),
        runs.select(F.struct(*_TEXT), F.struct(*searches)),
        build_fields,
    )


class _SymbolBatch(NamedTuple):
    """The bytes or words of a batch of texts. `codes` are small integers; `values` are stable across batches.

    `in_bytes` converts symbol ranges (starts and exclusive ends) to byte ranges in the concatenated texts.
    """

    codes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    in_bytes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


_SymbolReader = Callable[[pa.Array], _SymbolBatch]


def _read_byte_symbols(texts: pa.Array) -> _SymbolBatch:
    data, offsets = flatten_bytes(texts)
    return _SymbolBatch(data, data, offsets, lambda starts, ends: (starts, ends))


def _read_word_symbols(texts: pa.Array) -> _SymbolBatch:
    words = split_words(texts)
    return _SymbolBatch(
        words.codes,
        hash_binaries(words.distinct)[words.codes],
        words.offsets,
        lambda starts, ends: (words.starts[starts], words.ends[ends - 1]),
    )


def _find_repeated_runs(
    texts: DataFrame,
    read: _SymbolReader,
    width: int,
    choices: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each text's runs of repeated windows as `start` and `end`. Anchors are the minimum of `choices` hashes."""
    chunk_udf = make_arrow_udf(
        partial(_split_into_chunks, read, width, choices),
        "array<struct<anchor: long, piece: long, offset: int, size: int, periodic: boolean>>",
        SHARD_BYTES,
    )
    with ScratchSpace(texts.sparkSession) as temp_scratch:
        locations = temp_scratch.keep(
            texts.select(*_TEXT, "copies", F.inline(chunk_udf("data")))
        )
        repeated = (
            locations.groupBy("anchor")
            .agg(F.expr("sum(copies + int(periodic)) AS times"))
            .filter("times > 1")
        )
        locations = scratch.keep(
            locations.join(temp_scratch.keep(repeated), "anchor", "left_semi")
        )
    chunks, chunk_stats = scratch.keep_measured(
        _deduplicate_chunks(texts, locations), {"bytes": "coalesce(sum(size), 0)"}
    )
    loads = chunks.groupBy("anchor").agg((F.sum("size") - F.max("size")).alias("load"))
    skewed_anchors, skew_stats = scratch.keep_measured(
        loads.filter(F.col("load") > ANCHOR_BYTES), {"anchors": "count(*)"}
    )

    num_shards = chunk_stats["bytes"] // SHARD_BYTES + 1
    if skew_stats["anchors"] and choices > 1:
        skewed_chunks = chunks.join(
            skewed_anchors, "anchor", "left_semi"
        ).withColumnsRenamed(dict(zip(_PIECE, _TEXT)))
        runs = _search_shards(
            chunks.join(skewed_anchors, "anchor", "left_anti"), read, width, num_shards
        ).union(
            _find_repeated_runs(
                skewed_chunks, read, width, max(choices // NARROWING, 1), scratch
            )
        )
    else:
        runs = _search_shards(chunks, read, width, num_shards)
    return locations.join(runs, _PIECE).selectExpr(
        *_TEXT, "offset + start AS start", "offset + end AS end"
    )


def _split_into_chunks(
    read: _SymbolReader, width: int, choices: int, texts: pa.Array
) -> pa.Array:
    (data, offsets), symbols = flatten_bytes(texts), read(texts)
    window_counts = np.maximum(np.diff(symbols.offsets) - width + 1, 0)
    positions = concat_ranges(symbols.offsets[:-1], window_counts)
    window_offsets = sizes_to_offsets(window_counts)
    hashes = window_hashes(symbols.values, width - choices + 1)
    anchors = window_minima(hashes, choices)[positions]
    boundaries = np.union1d(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, window_offsets
    )
    # In periodic text the same anchor can repeat indefinitely, so split long runs.
    _, first_idx, counts = split_ranges(boundaries[:-1], np.diff(boundaries), choices)
    (starts, ends), raw = (
        symbols.in_bytes(
            positions[first_idx], positions[first_idx] + counts + width - 1
        ),
        data.tobytes(),
    )
    contents = pa.array(
        [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
    chunk_offsets = np.searchsorted(first_idx, window_offsets)
    # Two windows in one chunk can be equal only if the anchor recurs as the window slides.
    anchor_hits = np.flatnonzero(hashes[positions + choices - 1] == anchors)
    chunks = struct_array(
        anchor=anchors[first_idx].view(np.int64),
        piece=hash_binaries(contents).view(np.int64),
        offset=starts - np.repeat(offsets[:-1], np.diff(chunk_offsets)),
        size=ends - starts,
        periodic=np.searchsorted(anchor_hits, first_idx + counts)
        > np.searchsorted(anchor_hits, first_idx + 1),
    )
    return list_array(chunks, chunk_offsets)


def _deduplicate_chunks(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each distinct chunk with its number of `copies` and its `data`, sliced from one text that contains it."""
    chunks_by_text = (
        locations.groupBy(*_PIECE, "size")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*_TEXT, "offset")).alias("source"),
        )
        .groupBy("source.id", "source.digest")
        .agg(
            F.collect_list(F.struct(*_PIECE, "size", "copies", "source.offset")).alias(
                "wanted"
            )
        )
    )

    def add_data(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda chunk: chunk.withField(
                "data", F.substring(data, chunk.offset + 1, chunk.size)
            ),
        )

    return (
        texts.dropDuplicates(_TEXT)
        .join(chunks_by_text, _TEXT)
        .select(F.inline(let(F.col("data"), add_data)))
        .drop("offset")
    )


def _search_shards(
    pieces: DataFrame, read: _SymbolReader, width: int, num_shards: int
) -> DataFrame:
    def search_shard(shard: pa.Table) -> pa.Table:
        contents = shard["data"].combine_chunks()
        (_, offsets), symbols = flatten_bytes(contents), read(contents)
        row_idx, starts, ends = find_repeated_windows(
            symbols.codes, symbols.offsets, shard["copies"].to_numpy(), width
        )
        bases = symbols.offsets[row_idx]
        starts, ends = (
            bounds - offsets[row_idx]
            for bounds in symbols.in_bytes(bases + starts, bases + ends)
        )
        return (
            shard.select(_PIECE)
            .take(row_idx)
            .append_column("start", [starts])
            .append_column("end", [ends])
        )

    sharded = pieces.select(
        *_PIECE,
        "copies",
        "data",
        F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
    )
    return sharded.groupBy("shard").applyInArrow(
        search_shard, "anchor long, piece long, start long, end long"
    )


def _merged(runs: Column) -> Column:
    """Merge overlapping or adjacent runs. They are sorted and come from different windows, so their ends are sorted."""
    first_runs = F.filter(
        runs, lambda run, i: F.coalesce(run.start > F.get(runs, i - 1).end, F.lit(True))
    )
    last_runs = F.filter(
        runs, lambda run, i: F.coalesce(run.end < F.get(runs, i + 1).start, F.lit(True))
    )
    spans = F.zip_with(
        first_runs,
        last_runs,
        lambda first, last: F.struct(first.start.alias("start"), last.end.alias("end")),
    )
    return F.coalesce(spans, F.array())


def _total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def _passage_fields(runs: Column) -> list[Column]:
    passages = _merged(runs)
    return [
        passages.alias("passages"),
        _total_span_length(passages).alias("n_passage_bytes"),
    ]


def _remove_spans(text: Column, runs: Column, extra_fields: list[Column]) -> Column:
    def build_fields(data: Column, spans: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.length(data))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.struct(
            F.length(data).cast("long").alias("n_bytes"),
            spans.alias("spans"),
            _total_span_length(spans).alias("n_removed"),
            F.array_join(segments, "").cast("binary").alias("kept_bytes"),
            *extra_fields,
        )

    return let(
        text, lambda data: let(_merged(runs), lambda spans: build_fields(data, spans))
    )
