import hashlib
import os
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    prose,
    read_table,
)
from viewledger.llm import burrows_wheeler, queries, repeated_spans
from viewledger.llm.burrows_wheeler import SEPARATOR, lcp_array, suffix_array
from viewledger.llm.repeated_spans import remove_repeated_spans


def reference_byte_spans(texts, width):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + width] for data in encoded for i in range(len(data) - width + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for i in range(len(data) - width + 1):
            if counts[data[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        yield [(run[0], run[-1] + 1) for run in runs], bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def reference_word_spans(texts, width):
    """Yield the byte spans covered by repeated word n-grams, and their total length, for each text."""
    ngrams_by_doc = []
    for text in texts:
        word_matches = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        windows = (
            word_matches[i : i + width] for i in range(len(word_matches) - width + 1)
        )
        ngrams_by_doc.append(
            [
                (
                    b" ".join(word[0] for word in window),
                    window[0].start(),
                    window[-1].end(),
                )
                for window in windows
            ]
        )
    counts = Counter(
        ngram for doc_ngrams in ngrams_by_doc for ngram, _, _ in doc_ngrams
    )
    for doc_ngrams in ngrams_by_doc:
        covered_offsets = {
            i
            for ngram, start, end in doc_ngrams
            if counts[ngram] > 1
            for i in range(start, end)
        }
        boundaries = sorted(covered_offsets ^ {i + 1 for i in covered_offsets})
        yield list(zip(boundaries[::2], boundaries[1::2])), len(covered_offsets)


def assert_passages_match_reference(result, rows, width):
    reference = reference_word_spans([text for _, text in rows], width)
    actual = [
        (row.doc_id, list(map(tuple, row.passages)), row.n_passage_bytes)
        for row in result
    ]
    assert_same(
        actual, [(doc_id, *passages) for (doc_id, _), passages in zip(rows, reference)]
    )


def assert_spans_match_reference(result, rows, width):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            spans,
            sum(end - start for start, end in spans),
            kept_bytes,
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, reference_byte_spans([text for _, text in rows], width)
        )
    ]
    actual = [
        (
            row.doc_id,
            row.n_bytes,
            list(map(tuple, row.spans)),
            row.n_removed,
            row.kept_bytes,
        )
        for row in result
    ]
    assert_same(actual, expected)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(2, 4), max_size=30), min_size=1, max_size=6),
    st.integers(1, 12),
)
def test_suffix_and_lcp_arrays_match_brute_force(strings, threshold):
    symbols = [symbol for string in strings for symbol in (*string, SEPARATOR)]
    order = suffix_array(np.array(symbols))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])
    suffixes = [symbols[i : symbols.index(SEPARATOR, i)] for i in order]
    expected = [
        min(len(os.path.commonprefix(pair)), threshold)
        for pair in zip([[], *suffixes], suffixes)
    ]
    assert lcp_array(np.array(symbols)[order - 1], threshold).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([2, 511, 512, 514, 70_000, 2**31 - 1]), max_size=40))
def test_suffix_array_is_sorted_for_any_alphabet_size(string):
    symbols = [*string, SEPARATOR]
    order = suffix_array(np.array(symbols, np.int32))
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def test_suffix_array_is_sorted_when_shard_is_too_large_for_packed_keys(monkeypatch):
    monkeypatch.setattr(burrows_wheeler, "_KEY_BITS", 18)
    symbols = [*(prose(40, 1) * 3).encode(), SEPARATOR]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_removes_only_spans_repeated_within_or_across_documents(spark):
    at_threshold = "x" + prose(200, 1).encode("ascii", "ignore").decode()[:398] + "y"
    below_threshold = prose(50, 2)[:300]
    rows = [
        (1, f"[{at_threshold}]"),
        (2, f"({at_threshold})"),
        (3, at_threshold[:-1]),
        (4, below_threshold),
        (5, below_threshold),
        (6, "a" * 400),
        (7, "b" * 401),
        (8, "ab " * 5000),
        (9, f"{prose(100, 3)} and again {prose(100, 3)}"),
        (10, prose(100, 4) + "é"),
        (11, prose(100, 4) + "è"),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_spans(
        documents(spark, rows, **conflicting_columns("id", "data", "runs", "n_bytes"))
    ).collect()
    assert_spans_match_reference(result, rows, 400)
    assert_passed_through(result, "id", "data", "runs")


@pytest.mark.parametrize("width", [1, 60])
def test_repartitioning_skewed_byte_anchors_preserves_result(
    spark, as_if_huge, monkeypatch, width
):
    monkeypatch.setattr(repeated_spans, "ANCHOR_BYTES", 100)
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 2000)
    rows = [
        (n, f"{prose(12, n)} {prose(6 + n % 9, 'shared')} {prose(12, -n)}")
        for n in range(1, 90)
    ]
    rows += [
        (100 + n, f"{prose(3, n)}{(str(1000 + n) * 40)[: 56 + n]}{prose(3, -n)}")
        for n in range(1, 40)
    ]
    assert_spans_match_reference(
        remove_repeated_spans(documents(spark, rows), width).collect(), rows, width
    )


def test_marks_repeated_passages_without_affecting_span_removal(spark):
    shared_passage = prose(50, "shared")
    rows = [
        (1, f"{prose(30, 1)} {shared_passage} {prose(30, 2)}"),
        (2, "\t" + shared_passage.lower().replace(" ", " \r\n") + " "),
        (3, shared_passage.rsplit(" ", 1)[0]),
        (4, "a " * 50),
        (5, "b " * 51),
        (6, "c d e " * 2000),
        (7, f"{prose(60, 3)} and again {prose(60, 3)}"),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, **conflicting_columns("id", "data", "passages"))
    result = remove_repeated_spans(docs, passage_words=50).collect()
    assert_passages_match_reference(result, rows, 50)
    assert_spans_match_reference(result, rows, 400)
    assert_passed_through(result, "id", "data")


@pytest.mark.parametrize("width", [1, 12])
def test_repartitioning_skewed_word_anchors_preserves_result(
    spark, as_if_huge, monkeypatch, width
):
    monkeypatch.setattr(repeated_spans, "ANCHOR_BYTES", 100)
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 2000)
    rows = [
        (n, f"{prose(8, n)} {prose(8 + n % 9, 'shared')} {prose(8, f'after {n}')}")
        for n in range(1, 90)
    ]
    result = remove_repeated_spans(
        documents(spark, rows), passage_words=width
    ).collect()
    assert_passages_match_reference(result, rows, width)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " \n")]])
def test_corpus_without_words_has_no_passages(spark, rows):
    assert_passages_match_reference(
        remove_repeated_spans(documents(spark, rows), passage_words=50).collect(),
        rows,
        50,
    )


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_query_reports_shared_passage_below_removal_threshold(spark, tmp_path):
    # Synthetic passage: 51 words in fewer than 400 bytes.
    passage = " ".join(f"w{n}" for n in range(51))
    rows = [
        (1, f"{prose(80, 1)} {passage}"),
        (2, f"{passage} {prose(80, 2)}"),
        (3, prose(131, 3)),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.repeated_span_removal(spark, tmp_path)
    assert_same(
        result.select("doc_id", "n_removed", "n_passage_bytes", "n_passages").collect(),
        [(1, 0, len(passage), 1), (2, 0, len(passage), 1), (3, 0, 0, 0)],
    )


def test_query_matches_sliding_window_reference(spark, sample_dir):
    docs = read_table(sample_dir, "documents")
    texts = [doc["text"] for doc in docs]
    reference = zip(
        docs, reference_byte_spans(texts, 400), reference_word_spans(texts, 50)
    )
    expected = [
        (
            doc["doc_id"],
            n_bytes := len(doc["text"].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            n_passage_bytes,
            len(passages),
        )
        for doc, (spans, kept_bytes), (passages, n_passage_bytes) in reference
    ]
    assert_same(queries.repeated_span_removal(spark, sample_dir).collect(), expected)
