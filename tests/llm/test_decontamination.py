import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    prose,
)
from viewledger.llm import decontamination, queries, sql
from viewledger.llm.decontamination import decontaminate
from viewledger.llm.suffix_automaton import SuffixAutomaton
from viewledger.llm.window_filter import WindowBloomFilter

short_word_lists = st.lists(st.integers(0, 2), max_size=12)


def occurrences(items, tokens, window_size):
    """Yield `(start, end, item_id)` for every occurrence of a benchmark item's n-grams in `tokens`."""
    for item_id, item in items:
        size = min(window_size, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        yield from (
            (i, i + size, item_id)
            for i in range(len(tokens) - size + 1)
            if tuple(tokens[i : i + size]) in ngrams
        )


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(short_word_lists, max_size=5),
    st.lists(st.integers(0, 3), max_size=30),
    st.integers(1, 6),
)
def test_automaton_finds_all_windows_and_longest_matches(items, text, window_size):
    automaton = SuffixAutomaton(items, window_size)
    actual = {
        (start, end, item)
        for start, end, _, item_ids in automaton.windows(text)
        for item in item_ids
    }
    assert actual == set(occurrences(enumerate(items), text, window_size))
    ngrams = {
        tuple(item[a:b])
        for item in items
        for b in range(len(item) + 1)
        for a in range(b)
    } | {()}
    longest = [
        max(n for n in range(end + 1) if tuple(text[end - n : end]) in ngrams)
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.matches(text)] == longest


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(short_word_lists, max_size=5),
    st.lists(short_word_lists, max_size=5),
    st.integers(1, 6),
    st.sampled_from([3, 9999]),
)
def test_bloom_filter_has_no_false_negatives_and_checks_texts_independently(
    items, texts, window_size, n_bytes
):
    def to_string_array(sequences):
        return pa.array([" ".join(map(str, words)) for words in sequences], pa.string())

    bloom_filter = WindowBloomFilter(window_size, n_bytes)
    bloom_filter.add(to_string_array(items))
    candidate_mask = bloom_filter.may_occur_in(to_string_array(texts)).to_pylist()
    match_mask = [
        any(occurrences(enumerate(items), text, window_size)) for text in texts
    ]
    assert all(
        is_candidate
        for is_candidate, is_match in zip(candidate_mask, match_mask)
        if is_match
    )
    assert candidate_mask == [
        bloom_filter.may_occur_in(to_string_array([text]))[0].as_py() for text in texts
    ]
    assert n_bytes == 3 or candidate_mask == match_mask


def test_partitioned_benchmark_writes_only_candidate_documents(spark):
    items = [(item_id, prose(30, f"item {item_id}")) for item_id in range(12)]
    rows = [(doc_id, prose(50, doc_id)) for doc_id in range(100, 300)] + [
        (1, " ".join(text for _, text in items))
    ]
    result = decontaminate(
        documents(spark, rows), benchmark(spark, items), part_bytes=1000
    )
    assert [
        row.doc_id for row in spark.read.parquet(*result.inputFiles()).collect()
    ] == [1]
    assert sorted((row.n_hit, len(row.item_ids)) for row in result.collect()) == [
        (0, 0)
    ] * 200 + [(360, 12)]


def test_partitioned_benchmark_returns_same_rows_without_collecting_to_driver(
    spark, as_if_huge, monkeypatch
):
    items = [(item_id, prose(30, f"item {item_id}")) for item_id in range(12)]
    rows = [
        (n, f"{items[n % 12][1]} {prose(50, n)} {items[n % 5][1]}") for n in range(60)
    ] + EDGE_CASE_ROWS
    docs = documents(spark, rows + rows[:3])
    benchmark_df = benchmark(spark, items)
    expected = decontaminate(docs, benchmark_df).collect()
    collected_tables = []
    original_to_arrow = type(docs).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    monkeypatch.setattr(decontamination, "GROUP_BYTES", 1000)
    assert_same(decontaminate(docs, benchmark_df, part_bytes=1000).collect(), expected)
    assert sum(table.num_rows for table in collected_tables) == 0
    assert (
        decontaminate(documents(spark, []), benchmark_df, part_bytes=1000).collect()
        == []
    )


@pytest.mark.parametrize(
    "part_bytes, filter_bytes",
    [(1 << 20, 9999), (400, 9999), (400, 1)],
    ids=["one automaton", "parts", "full filter"],
)
def test_hits_match_brute_force_search(spark, monkeypatch, part_bytes, filter_bytes):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BYTES", filter_bytes)
    item = prose(30, "item")
    items = [
        (10, item),
        (10, item),
        (9, item[20:]),
        (2, "Short, item!"),
        (3, None),
        (4, "?!"),
        (None, prose(20, "no id")),
    ]
    rows = [
        (
            1,
            f"{prose(100, 1)} {item.replace(' ', ' - ').replace('a', 'A')} {prose(100, 2)}",
        ),
        (2, " ".join(item.split()[:12])),
        (3, " ".join(item.split()[:13] + ["pad"] * 247)),
        (4, " ".join(item.split()[:13] + ["pad"] * 248)),
        (5, "a short item, another SHORT ITEM; short"),
        (6, "item"),
        *EDGE_CASE_ROWS,
    ]

    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    def build_expected_row(doc_id, text):
        matches = list(
            occurrences(
                [(item_id, tokenize(item_text)) for item_id, item_text in items],
                tokenize(text),
                13,
            )
        )
        n_hit = len({i for start, end, _ in matches for i in range(start, end)})
        item_ids = sorted(
            {str(item_id) for *_, item_id in matches if item_id is not None}
        )
        return (
            doc_id,
            len(tokenize(text)),
            n_hit,
            item_ids,
            n_hit > 0 and 20 * n_hit >= len(tokenize(text)),
        )

    docs = documents(spark, rows, **conflicting_columns("_findings", "n_hit"))
    result = decontaminate(
        docs, benchmark(spark, items), part_bytes=part_bytes
    ).collect()
    assert_same(
        [
            (row.doc_id, row.n_words, row.n_hit, row.item_ids, row.contaminated)
            for row in result
        ],
        [build_expected_row(*row) for row in rows],
    )
    assert {row.doc_id: row.longest_match for row in result if row.n_hit} == {
        1: 30,
        3: 13,
        4: 13,
        5: 2,
        None: 20,
    }
    assert_passed_through(result, "_findings")


def test_removes_matched_spans_and_preserves_clean_texts(spark):
    docs = documents(
        spark,
        [
            (1, "Ça va: red, green blue! Then RED GREEN BLUE"),
            (2, "red green"),
            (3, None),
        ],
    )
    result = (
        decontaminate(docs, benchmark(spark, [(1, "red green blue")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.clean_text, row.spans) for row in result] == [
        ("Ça va: ! Then ", [(8, 23), (30, 44)]),
        ("red green", []),
        ("", []),
    ]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a b")])).collect()
        == []
    )
    assert (
        decontaminate(documents(spark, [(1, "a b")]), benchmark(spark, []))
        .first()
        .n_hit
        == 0
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_contamination(spark, sample_dir),
        sql.CONTAMINATION,
        sample_dir,
    )
