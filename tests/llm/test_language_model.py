import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, conflicting_columns, documents, prose
from viewledger.llm import count_exchange, language_model, queries
from viewledger.llm.language_model import score_documents

END = None


def reference_probabilities(rows, is_training, order, strength):
    """Compute expected document scores directly from the recursive definition of interpolated n-gram probabilities."""
    sequences = [[END, *(text or "").encode().lower().split(), END] for _, text in rows]
    counts = Counter(
        tuple(tokens[i - n + 1 : i + 1])
        for (doc_id, _), tokens in zip(rows, sequences)
        if is_training(doc_id)
        for i in range(1, len(tokens))
        for n in range(1, min(order, i + 1) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    n_train_tokens = sum(unigram_counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.1) / (
                n_train_tokens + 0.1 * (len(unigram_counts) + 1)
            )
        return (counts[ngram] + strength * probability(ngram[1:])) / (
            counts[ngram[:-1]] + strength
        )

    def score(tokens, n):
        return sum(
            math.log10(probability(tuple(tokens[max(i - n + 1, 0) : i + 1])))
            for i in range(1, len(tokens))
        )

    return [
        {
            "doc_id": doc_id,
            "trained_on": is_training(doc_id),
            "n_tokens": len(tokens) - 1,
            "n_known": sum(counts[token,] > 0 for token in tokens[1:]),
            "train_tokens": n_train_tokens,
            "base_score": score(tokens, 1),
            "score": score(tokens, order),
        }
        for (doc_id, _), tokens in zip(rows, sequences)
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(1, 3), (3, 2), (4, 512)])
def test_sharded_automaton_matches_reference_scores(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(count_exchange, "SHARD_KEYS", 5000)
    monkeypatch.setattr(count_exchange, "MAX_FAN_OUT", fan_out)
    rows = [(n, prose(20 * n, n, vocabulary=25)) for n in range(30)] + EDGE_CASE_ROWS
    docs = documents(spark, rows, **conflicting_columns("block", "training", "score"))
    scores = score_documents(docs, F.col("doc_id") % 4 != 1, order, strength=2.0)
    expected = reference_probabilities(
        rows,
        lambda doc_id: doc_id is not None and math.fmod(doc_id, 4) != 1,
        order,
        2.0,
    )
    assert_same_rows(collect_rows(scores), expected)


def test_handles_texts_shorter_than_ngram_order_with_empty_training_set(spark):
    scores = score_documents(documents(spark, [(1, None), (2, "")]), F.lit(False))
    assert sorted(scores.collect()) == [
        (1, False, 1, 0, 0, 0.0, 0.0),
        (2, False, 1, 0, 0, 0.0, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, []), F.lit(True)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 10 == 0)
        for row in scores
    )
    held_out = [row for row in scores if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    assert sum(row.score > row.base_score for row in held_out) > 0.7 * len(held_out)
