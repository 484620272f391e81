"""Detect and remove passages in training documents that overlap with benchmark items.

A small benchmark is sent to the executors as a single suffix automaton, so documents are never shuffled. A larger one
is partitioned and stays on the executors. A Bloom filter of its windows rules out most documents. The remaining
candidates are routed by window hash to the matching partitions, and each task builds the automaton it needs. The
corpus is therefore scanned at most twice, and only candidate documents are written or shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    binary_array,
    balanced_slices,
    flatten_bytes,
    flatten_lists,
    list_array,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    struct_array,
    find_true_runs,
)
from viewledger.llm.frames import (
    SLICE_BYTES,
    make_arrow_udf,
    text_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    written_steps,
)
from viewledger.llm.suffix_automaton import SuffixAutomaton
from viewledger.llm.window_filter import WindowBloomFilter, hash_item_windows
from viewledger.llm.words import LETTERS_AND_DIGITS, TokenizedTexts, split_words
from viewledger.sources.scratch import ScratchSpace, keep

# Size limit for the Bloom filter sent to executors. Larger benchmarks cause more false positives but the same results.
MAX_FILTER_BYTES = 1 << 26
# A partition's candidates are salted into groups of about this size. Each group builds its own copy of the automaton.
GROUP_BYTES = 1 << 24

# A document's matches across partitions: matched word indices, longest match length and matched item IDs.
_MATCHES_SCHEMA = (
    "struct<hits: array<long>, longest_match: long, item_ids: array<string>>"
)
_REPORT_SCHEMA = (
    "n_words long, n_hit long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>, clean_text string"
)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Check every document for overlap with the items in `benchmark` (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A window is `window`
    consecutive words of an item, or the whole item if it is shorter. A word inside any occurrence of a window counts as
    a hit. Each process holds at most `part_bytes` of items, or a single item, at a time.

    Adds `n_words`, `n_hit`, `longest_match` (in words; 0 without hits), `item_ids` (distinct, as sorted strings),
    `spans` (byte ranges of consecutive hits), `clean_text` (the text with those spans removed) and `contaminated` (true
    if there are hits and they make up at least `max_percent` of the words, meaning the document should be dropped).

    A null text has no words and an empty `clean_text`. Items without words match nothing; items with a null ID match
    but are omitted from `item_ids`. Items are deduplicated, and duplicate documents each get the same result. Existing
    columns with the output names are replaced. An empty benchmark matches nothing, and empty `docs` yields no rows.
    """
    if window < 1 or part_bytes < 1:
        raise ValueError("window and part_bytes must be positive")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    ).distinct()
    matches_col = unique_column_name(docs, "_findings")
    if items.agg(_num_splits(part_bytes)).first().ways == 1:
        docs = docs.withColumn(matches_col, F.lit(None).cast(_MATCHES_SCHEMA))
        pending_items = items
    else:
        docs = _with_matches(docs, matches_col, items, window, part_bytes)
        pending_items = items.limit(0)
    report_udf = make_arrow_udf(
        partial(_build_report, _BenchmarkMatcher(pending_items.toArrow(), window)),
        _REPORT_SCHEMA,
    )
    return (
        with_struct_fields(docs, report_udf(text_or_empty(), matches_col))
        .drop(matches_col)
        .withColumn("contaminated", _exceeds_threshold(max_percent))
    )


def _with_matches(
    docs: DataFrame, name: str, items: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Add column `name` with the matches from all benchmark partitions, or null where no match is possible."""
    with written_steps(docs.sparkSession) as scratch:
        items = _partition_items(items, part_bytes, scratch)
        bloom_filter = _build_window_filter(items, window, part_bytes)
        is_candidate = make_arrow_udf(bloom_filter.may_occur_in, "boolean")(
            text_or_empty()
        )
        candidates = scratch.keep(docs.filter(is_candidate))
        texts = candidates.select(
            text_key().alias("text_key"), text_or_empty().alias("text")
        )
        texts = scratch.keep(texts.dropDuplicates(["text_key"]))
        matches = _search_partitions(
            texts,
            _route_to_partitions(texts, items, bloom_filter, window, scratch),
            items,
            window,
            scratch,
        )
        key_col = unique_column_name(docs, "_key")
        candidates = keep(
            candidates.withColumn(key_col, text_key())
            .join(matches.toDF(key_col, name), key_col, "left")
            .drop(key_col)
        )
    return (
        docs.filter(~is_candidate)
        .withColumn(name, F.lit(None).cast(_MATCHES_SCHEMA))
        .union(candidates)
    )


def _exceeds_threshold(max_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= max_percent * F.col("n_words")
    )


def _num_splits(part_bytes: int) -> Column:
    """Return the number of partitions to split a group of items into: 1 if it fits in `part_bytes` or has one item."""
    total = "sum(octet_length(text) + coalesce(octet_length(item_id), 0))"
    return F.expr(
        f"IF({total} > {part_bytes}, least(count(*), 5 * {total} DIV {4 * part_bytes} + 1), 1) AS ways"
    )


def _partition_items(
    items: DataFrame, part_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign each item a `part`, splitting by hash until every partition fits in `part_bytes` or has one item."""
    items = scratch.keep(items.withColumn("part", F.lit(0).cast("long")))
    for seed in count():
        oversized = (
            items.groupBy("part").agg(_num_splits(part_bytes)).filter("ways > 1")
        )
        oversized, metrics = scratch.keep_measured(oversized, {"parts": "count(*)"})
        if not metrics["parts"]:
            return items
        part_expr = f"IF(ways IS NULL, part, xxhash64(part, pmod(xxhash64({seed}, item_id, text), ways))) AS part"
        items = scratch.keep(
            items.join(oversized, "part", "left").selectExpr(
                "item_id", "text", part_expr
            )
        )


def _build_window_filter(
    items: DataFrame, window: int, part_bytes: int
) -> WindowBloomFilter:
    """Build a Bloom filter over all benchmark partitions, populating and merging it on the executors."""
    n_bytes = min(
        items.agg(F.sum(F.octet_length("text"))).first()[0] + part_bytes,
        MAX_FILTER_BYTES,
    )

    def build_partial_filter(
        parts: Iterable[Row],
    ) -> Iterator[tuple[int, WindowBloomFilter]]:
        bloom_filter = WindowBloomFilter(window, n_bytes)
        for part in parts:
            bloom_filter.add(pa.array(part.texts, pa.large_binary()))
        yield 0, bloom_filter

    parts = items.groupBy("part").agg(F.collect_list("text").alias("texts"))
    return (
        parts.rdd.mapPartitions(build_partial_filter)
        .reduceByKey(WindowBloomFilter.merge, 1)
        .values()
        .collect()[0]
    )


def _route_to_partitions(
    texts: DataFrame,
    items: DataFrame,
    bloom_filter: WindowBloomFilter,
    window: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return a (`text_key`, `n_bytes`, `part`) row for each text and partition that share a window hash."""

    def hash_partition(part: pa.Table) -> pa.Table:
        hash_arrays = [
            hashes
            for _, hashes in hash_item_windows(part["text"].combine_chunks(), window)
        ]
        hashes = np.unique(np.concatenate([np.empty(0, np.uint64), *hash_arrays])).view(
            np.int64
        )
        return pa.table(
            {
                "hash": hashes,
                "part": np.full(len(hashes), part["part"][0].as_py(), np.int64),
            }
        )

    part_hashes = scratch.keep(
        items.groupBy("part").applyInArrow(hash_partition, "hash long, part long")
    )
    candidate_hashes = F.array_distinct(
        make_arrow_udf(bloom_filter.candidates_in, "array<long>")("text")
    )
    text_hashes = texts.select(
        "text_key",
        F.octet_length("text").alias("n_bytes"),
        candidate_hashes.alias("hashes"),
    )
    text_hashes = text_hashes.select(
        "text_key", "n_bytes", F.explode_outer("hashes").alias("hash")
    )
    return scratch.keep(text_hashes.join(part_hashes, "hash").drop("hash").distinct())


def _search_partitions(
    texts: DataFrame,
    routes: DataFrame,
    items: DataFrame,
    window: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Match each text against the partitions it was routed to and merge the results by `text_key`."""

    def search_group(group: pa.Table, part: pa.Table) -> pa.Table:
        matcher = _BenchmarkMatcher(part, window)
        group_texts = group["text"].combine_chunks()
        earlier = group["findings"].combine_chunks()
        slices = balanced_slices(pc.binary_length(group_texts).to_numpy(), SLICE_BYTES)
        matches = [
            _accumulate_matches(matcher, group_texts[rows], earlier[rows]).cast(
                earlier.type
            )
            for rows in slices
        ]
        return pa.table(
            {
                "text_key": group["text_key"],
                "findings": pa.chunked_array(matches, earlier.type),
            }
        )

    salt_counts = scratch.keep(
        routes.groupBy("part").agg(
            F.ceil(F.sum("n_bytes") / GROUP_BYTES).alias("groups")
        )
    )
    salted = routes.join(salt_counts, "part").selectExpr(
        "text_key", "part", "pmod(xxhash64(text_key), groups) AS salt"
    )
    routed = (
        scratch.keep(salted)
        .join(texts, "text_key")
        .withColumn("findings", F.lit(None).cast(_MATCHES_SCHEMA))
    )
    replicated_items = items.join(salt_counts, "part").withColumn(
        "salt", F.expr("explode(sequence(0, groups - 1))")
    )
    return scratch.keep(
        routed.groupBy("part", "salt")
        .cogroup(replicated_items.groupBy("part", "salt"))
        .applyInArrow(search_group, f"text_key binary, findings {_MATCHES_SCHEMA}")
        .groupBy("text_key")
        .agg(
            F.struct(
                F.array_distinct(F.flatten(F.collect_set("findings.hits"))).alias(
                    "hits"
                ),
                F.max("findings.longest_match").alias("longest_match"),
                F.array_distinct(F.flatten(F.collect_list("findings.item_ids"))).alias(
                    "item_ids"
                ),
            ).alias("findings")
        )
    )


class _BenchmarkMatcher:
    """Matches documents against one benchmark partition using a suffix automaton."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), LETTERS_AND_DIGITS)
        self._item_ids = items["item_id"].to_pylist()
        self._vocabulary = words.distinct
        self._automaton = SuffixAutomaton(
            [words.codes[a:b].tolist() for a, b in pairwise(words.offsets)], window
        )

    def search(
        self, words: TokenizedTexts, earlier: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Find matches and merge them with those in `earlier`.

        Return a per-word hit mask, and each text's longest match length and matched item IDs.
        """
        earlier_hits, earlier_longest, earlier_ids = earlier.flatten()
        hit_indices, offsets = flatten_lists(earlier_hits)
        is_hit = np.zeros(len(words.codes), bool)
        longest_match = earlier_longest.fill_null(0).to_numpy().copy()
        is_hit[hit_indices + words.offsets[parent_indices(offsets)]] = True
        matched_ids = [set(ids or ()) for ids in earlier_ids.to_pylist()]

        codes = (
            pc.index_in(words.distinct, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        # An out-of-vocabulary word resets the automaton to its root, so only long enough runs of known words can match.
        text_ids, starts, ends = _find_flagged_runs(codes >= 0, words.offsets)
        long_enough = ends - starts >= self._automaton.shortest_window
        for text_id, run_start, run_end in zip(
            *(column[long_enough].tolist() for column in (text_ids, starts, ends))
        ):
            for start, end, match_length, items in self._automaton.windows(
                codes[run_start:run_end].tolist()
            ):
                is_hit[run_start + start : run_start + end] = True
                longest_match[text_id] = max(longest_match[text_id], match_length)
                matched_ids[text_id].update(self._item_ids[item] for item in items)
        return (
            is_hit,
            longest_match,
            pa.array(
                [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
            ),
        )


def _find_flagged_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal run of flagged words within a text."""
    starts, ends = find_true_runs(mask, offsets)
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends


def _accumulate_matches(
    matcher: _BenchmarkMatcher, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    words = split_words(texts, LETTERS_AND_DIGITS)
    is_hit, longest_match, item_ids = matcher.search(words, earlier)
    hits = list_array(
        concat_ranges(0, np.diff(words.offsets))[is_hit],
        sizes_to_offsets(is_hit)[words.offsets],
    )
    return struct_array(hits=hits, longest_match=longest_match, item_ids=item_ids)


def _build_report(
    matcher: _BenchmarkMatcher, texts: pa.Array, earlier: pa.Array
) -> pa.Array:
    words, (data, offsets) = split_words(texts, LETTERS_AND_DIGITS), flatten_bytes(
        texts
    )
    is_hit, longest_match, item_ids = matcher.search(words, earlier)
    text_ids, run_starts, run_ends = _find_flagged_runs(is_hit, words.offsets)
    starts = words.starts[run_starts]
    ends = words.ends[run_ends - 1]
    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    cleaned = binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)),
        offsets - sizes_to_offsets(ends - starts)[span_offsets],
    )
    return struct_array(
        n_words=np.diff(words.offsets),
        n_hit=np.diff(sizes_to_offsets(run_ends - run_starts)[span_offsets]),
        longest_match=longest_match,
        item_ids=item_ids,
        spans=list_array(
            struct_array(
                start=starts - offsets[text_ids], end=ends - offsets[text_ids]
            ),
            span_offsets,
        ),
        clean_text=cleaned.view(pa.large_string()),
    )
