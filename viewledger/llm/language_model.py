"""Score documents with an n-gram language model trained on the corpus itself.

The model is unpruned, so it is as large as the corpus and is never loaded on a single machine. Texts are tokenized once
into blocks. For each order, every block fetches the corpus-wide counts of its n-grams (see `count_exchange`). It then
builds the part of the backoff automaton reachable from its texts and uses it to score them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    balanced_slices,
    flatten_bytes,
    hash_binaries,
    list_array,
    sizes_to_offsets,
    parent_indices,
    pack_integers,
    unpack_integers,
)
from viewledger.llm.backoff_automaton import (
    BOUNDARY,
    BackoffAutomaton,
    TokenBlock,
    Ngrams,
    UnigramModel,
    leave_one_out_log_likelihoods,
)
from viewledger.llm.count_exchange import exchange_counts, decode_responses
from viewledger.llm.frames import text_or_empty, written_steps
from viewledger.llm.words import split_words
from viewledger.sources.scratch import ScratchSpace, keep

BLOCK_BYTES = 4 << 20
# Candidate values for the smoothing strength grid search.
SMOOTHING_STRENGTHS = tuple(4.0**power for power in range(10))


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    strength: float | None = None,
    pseudocount: float = 0.1,
) -> DataFrame:
    """Train an n-gram model on the rows where `training` is true, and score every row with it.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. N-grams are identified by
    64-bit hashes. `strength` weights the lower-order estimate against an n-gram's own count; by default it is chosen to
    maximize the leave-one-out training likelihood. To score against a separate corpus, pass the union of both.

    Returns one row per input row, with only these columns: `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen
    in training), `train_tokens` (in the whole corpus), and the text's log10 probability under unigrams smoothed by
    `pseudocount` (`base_score`) and under the model (`score`).

    A null or empty text has only the end token. A null condition is treated as false. Duplicate rows are each counted
    and scored, and ids may be null. Without training rows, every token has probability 1. Empty input returns no rows.
    """
    if order < 1 or pseudocount <= 0 or (strength is not None and strength <= 0):
        raise ValueError("order, strength and pseudocount must be positive")
    rows = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    block_schema = ", ".join(
        [
            f"doc_ids array<{id_type}>",
            *(f"{name} binary" for name in TokenBlock._fields),
            "size long",
        ]
    )
    with written_steps(docs.sparkSession) as scratch:
        blocks = rows.mapInArrow(partial(_tokenize, BLOCK_BYTES), block_schema)
        blocks, corpus_metrics = scratch.keep_measured(
            blocks.withColumn("block", F.monotonically_increasing_id()),
            {"tokens": "coalesce(sum(size), 0)"},
        )
        responses = [
            _count_corpus_ngrams(blocks, n, corpus_metrics["tokens"], scratch)
            for n in range(1, order + 1)
        ]
        total_tokens, vocab_size = (
            responses[0].agg(F.sum("total"), F.sum("counted_keys")).first()
        )
        unigrams = UnigramModel(total_tokens or 0, vocab_size or 0, pseudocount)
        blocks_with_counts = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, responses).groupBy("asker")
        )
        strength = strength or _select_best_strength(blocks_with_counts, unigrams)
        return keep(
            blocks_with_counts.applyInArrow(
                lambda block, block_responses: _score_block(
                    block, block_responses, unigrams, strength
                ),
                f"doc_id {id_type}, trained_on boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double",
            )
        )


def _tokenize(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in balanced_slices(
            np.diff(flatten_bytes(batch["text"])[1]), block_bytes
        ):
            docs = batch[row_slice]
            words = split_words(docs["text"])
            block = TokenBlock(
                word_hashes=np.insert(hash_binaries(words.distinct), BOUNDARY, 1),
                tokens=np.insert(words.codes + 1, words.offsets, BOUNDARY),
                sizes=np.diff(words.offsets) + 1,
                training=docs["training"].to_numpy(zero_copy_only=False),
            )
            packed = {
                name: [pack_integers(values)]
                for name, values in block._asdict().items()
            }
            doc_ids = list_array(docs["doc_id"], np.array([0, len(docs)]))
            yield pa.record_batch(
                {"doc_ids": doc_ids, **packed, "size": [len(block.tokens)]}
            )


def _deserialize_block(row: pa.RecordBatch | pa.Table) -> TokenBlock:
    dtypes = {
        "word_hashes": np.uint64,
        "tokens": np.int32,
        "sizes": np.int64,
        "training": bool,
    }
    return TokenBlock(
        **{
            name: unpack_integers(row[name][0].as_py(), dtype)
            for name, dtype in dtypes.items()
        }
    )


def _count_corpus_ngrams(
    blocks: DataFrame, n: int, tokens: int, scratch: ScratchSpace
) -> DataFrame:
    def count_block_ngrams(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        block = _deserialize_block(row)
        positions, hashes = block.ngrams(n)
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        np.subtract.at(
            counts,
            np.searchsorted(
                unique_hashes, np.sort(hashes[~block.in_training()[positions]])
            ),
            1,
        )
        return unique_hashes, counts

    with ScratchSpace(blocks.sparkSession) as exchange_scratch:
        return scratch.keep(
            exchange_counts(
                blocks, count_block_ngrams, tokens, exchange_scratch
            ).withColumn("n", F.lit(n))
        )


def _load_block_with_counts(
    row: pa.Table, responses: pa.Table
) -> tuple[TokenBlock, list[Ngrams]]:
    """Return a block and its n-grams by order, up to the highest order that its texts are long enough for."""
    block = _deserialize_block(row)
    orders = sorted(responses["n"].unique().to_pylist())
    return block, [
        Ngrams.locate(
            block, n, decode_responses(responses.filter(pc.equal(responses["n"], n)))
        )
        for n in orders
    ]


def _select_best_strength(
    blocks_with_counts: PandasCogroupedOps, unigrams: UnigramModel
) -> float:
    def evaluate_strengths(row: pa.Table, responses: pa.Table) -> pa.Table:
        likelihoods = leave_one_out_log_likelihoods(
            *_load_block_with_counts(row, responses), unigrams, SMOOTHING_STRENGTHS
        )
        return pa.table({"strength": SMOOTHING_STRENGTHS, "likelihood": likelihoods})

    block_likelihoods = blocks_with_counts.applyInArrow(
        evaluate_strengths, "strength double, likelihood double"
    )
    totals = block_likelihoods.groupBy("strength").agg(
        F.round(F.sum("likelihood"), 6).alias("likelihood")
    )
    return (
        totals.agg(F.max_by("strength", F.struct("likelihood", "strength"))).first()[0]
        or SMOOTHING_STRENGTHS[0]
    )


def _score_block(
    row: pa.Table, responses: pa.Table, unigrams: UnigramModel, strength: float
) -> pa.Table:
    block, ngrams_by_order = _load_block_with_counts(row, responses)
    doc_indices = parent_indices(sizes_to_offsets(block.sizes))
    counts = ngrams_by_order[0].count_at(np.arange(1, len(block.tokens)))
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "trained_on": block.training,
            "n_tokens": block.sizes,
            "n_known": np.bincount(doc_indices[counts > 0], minlength=len(block.sizes)),
            "train_tokens": np.full(len(block.sizes), unigrams.total),
            "base_score": np.bincount(
                doc_indices, np.log10(unigrams.probability(counts))
            ),
            "score": BackoffAutomaton(block, ngrams_by_order, unigrams, strength).score(
                block
            ),
        }
    )
