"""Aggregate key counts across a corpus and return the global counts to each block.

Each block sends its sorted 64-bit keys and local counts, range-partitioned into one compressed request row per shard.
The response holds only the global counts, in the same order. This shuffles a few bytes per key instead of the tens
that a row per key would take, and a key present in every block costs its shard one entry per block.

A large corpus needs more shards than a block has keys. Above `MAX_FAN_OUT` shards, requests therefore go through a
tree aggregation: each level merges them by groups of blocks (`team`) and repartitions them into narrower key ranges.
This keeps row and group sizes independent of the corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import sizes_to_offsets, pack_integers, unpack_integers
from viewledger.sources.scratch import ScratchSpace

SHARD_KEYS = 1_000_000
MAX_FAN_OUT = 512

_REQUEST_SCHEMA = "asker long, shard long, gaps binary, counts binary"
_RESPONSE_SCHEMA = (
    "asker long, shard long, counts binary, total long, counted_keys long"
)

# Returns the sorted distinct keys of a block (a single row) and their local counts.
LocalCountsFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def exchange_counts(
    blocks: DataFrame, local_counts: LocalCountsFn, max_keys: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the global counts for each `block` (as `asker`), to be decoded with `decode_responses`.

    `max_keys` is an upper bound on the number of keys across all blocks. Summed over all rows, `total` gives the sum
    of all counts and `counted_keys` gives the number of distinct keys with a positive count.
    """
    num_shards = max_keys // SHARD_KEYS + 1
    num_levels = next(
        num_levels for num_levels in count(1) if MAX_FAN_OUT**num_levels >= num_shards
    )
    fan_out = next(fan_out for fan_out in count(1) if fan_out**num_levels >= num_shards)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            yield from _questions(
                row["block"][0], *local_counts(row), fan_out
            ).to_batches()

    def resolve_requests(questions: DataFrame, level: int) -> DataFrame:
        if level == num_levels:
            return questions.groupBy("shard").applyInArrow(
                _serve_requests, _RESPONSE_SCHEMA
            )
        group_id = F.pmod(F.xxhash64("asker"), F.lit(fan_out ** (num_levels - level)))
        grouped = scratch.keep(questions.withColumn("team", group_id)).groupBy(
            "team", "shard"
        )
        merged = grouped.applyInArrow(
            lambda group: _combine_requests(group, fan_out ** (level + 1)),
            _REQUEST_SCHEMA,
        )
        responses = resolve_requests(merged, level + 1).withColumn(
            "wider_shard", F.expr(f"shard DIV {fan_out}")
        )
        return grouped.cogroup(responses.groupBy("asker", "wider_shard")).applyInArrow(
            _distribute_responses, _RESPONSE_SCHEMA
        )

    return resolve_requests(blocks.mapInArrow(build_requests, _REQUEST_SCHEMA), 1)


def decode_responses(answers: pa.Table) -> np.ndarray:
    """Decode one requester's responses into global counts, in key order."""
    return _unpack_all(answers.sort_by("shard")["counts"].to_pylist())


def _unpack_all(parts: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([unpack_integers(part) for part in parts])


def _questions(
    asker: pa.Scalar, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.Table:
    shard_ids, starts = np.unique(
        (keys >> 32) * np.uint64(num_shards) >> 32, return_index=True
    )
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(keys)])]
    return pa.table(
        {
            "asker": pa.repeat(asker, len(parts)),
            "shard": shard_ids.astype(np.int64),
            "gaps": pa.array(
                [
                    pack_integers(np.diff(keys[part], prepend=np.uint64(0)))
                    for part in parts
                ],
                pa.binary(),
            ),
            "counts": pa.array(
                [pack_integers(counts[part]) for part in parts], pa.binary()
            ),
        }
    )


class _CountAggregator:
    """Aggregates a group of requests into distinct, unsorted `keys` and their summed `counts`."""

    def __init__(self, questions: pa.Table):
        request_keys = [
            np.cumsum(unpack_integers(deltas, np.uint64))
            for deltas in questions["gaps"].to_pylist()
        ]
        self._questions = questions
        self._offsets = sizes_to_offsets(np.array([len(keys) for keys in request_keys]))
        self._numbers, self.keys = pd.factorize(np.concatenate(request_keys))
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(
            self.counts, self._numbers, _unpack_all(questions["counts"].to_pylist())
        )

    def answers(self, total: int, counted_keys: int) -> pa.Table:
        """Build one response row per request. `total` and `counted_keys` are set on the first row and 0 elsewhere."""
        is_first = np.arange(len(self._questions)) == 0
        return pa.table(
            {
                "asker": self._questions["asker"],
                "shard": self._questions["shard"],
                "counts": [
                    pack_integers(self.counts[self._numbers[start:end]])
                    for start, end in pairwise(self._offsets)
                ],
                "total": is_first * total,
                "counted_keys": is_first * counted_keys,
            }
        )


def _serve_requests(questions: pa.Table) -> pa.Table:
    aggregator = _CountAggregator(questions)
    return aggregator.answers(
        aggregator.counts.sum(), np.count_nonzero(aggregator.counts)
    )


def _combine_requests(questions: pa.Table, num_shards: int) -> pa.Table:
    aggregator = _CountAggregator(questions)
    order = np.argsort(aggregator.keys)
    return _questions(
        questions["team"][0],
        aggregator.keys[order],
        aggregator.counts[order],
        num_shards,
    )


def _distribute_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    aggregator = _CountAggregator(questions)
    aggregator.counts[np.argsort(aggregator.keys)] = decode_responses(answers)
    return aggregator.answers(
        answers["total"].to_numpy().sum(), answers["counted_keys"].to_numpy().sum()
    )
