import re
from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    prose,
    read_table,
    words,
)
from viewledger.llm import queries, sql
from viewledger.llm.quality_rules import clean_lines

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured(doc_id, text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_python_reference(spark):
    rows = [(n, " ".join(words(3 * n, n, vocabulary=2 + n % 3))) for n in range(30)]
    rows += [
        (40, "a\n\na\n \n \na\r\na\n<#>"),
        (41, "x " * 6),
        (42, "a b c d e " * 2 + " ".join(map(str, range(40)))),
        *EDGE_CASE_ROWS,
    ]
    result = clean_lines(
        documents(spark, rows, **conflicting_columns("n_words", "kept"))
    ).collect()
    assert_same(
        [[row[name] for name in METRIC_COLUMNS] for row in result],
        [measured(*row) for row in rows],
    )
    assert not any(row.kept for row in result if row.base_failed)
    assert_passed_through(result)


def test_each_rule_removes_matching_lines_and_preserves_prose(spark):
    retained_lines = [
        prose(40, 1),
        "",
        'She asked, "Why?"',
        "It costs $5, or 10% more.",
        prose(16, 2) + " And then it breaks",
    ]
    removed_lines = [
        "Home | News | About us",
        "Back to top",
        "© 2026. All rights reserved.",
        "BUY!!! NOW!!!",
        "cheap shoes sale",
    ]
    text = "\n".join(
        line for pair in zip(retained_lines, removed_lines) for line in pair
    )
    row = clean_lines(documents(spark, [(1, text)])).first()
    assert (row.clean_text, row.n_removed_lines, row.lost_chars) == (
        "\n".join(retained_lines),
        5,
        len("".join(removed_lines)),
    )
    assert (
        row.broken_rules
        == ["boilerplate", "navigation", "no_punctuation", "too_much_punctuation"]
        and row.kept
    )


def test_document_is_rejected_when_removed_fraction_exceeds_threshold(spark):
    clean_text = prose(24, 1)
    docs = documents(
        spark,
        [
            (extra_chars, f"{clean_text}\n{'x' * (len(clean_text) + extra_chars)}")
            for extra_chars in (1, 2)
        ],
    )
    assert sorted(clean_lines(docs).select("doc_id", "kept").collect()) == [
        (1, True),
        (2, False),
    ]
    assert clean_lines(docs, rules={}).filter("kept").count() == 2


def test_empty_table_returns_no_rows(spark):
    assert clean_lines(documents(spark, [])).collect() == []


def test_query_matches_reference_sql_and_agrees_with_labels(spark, sample_dir):
    verdicts = queries.line_rule_verdicts(spark, sample_dir)
    assert_matches_sql(verdicts, sql.TEXT_METRICS, sample_dir)
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")
    }
    matches_label = [
        row.kept == quality_by_id[row.doc_id]
        for row in verdicts.collect()
        if row.doc_id in quality_by_id and not row.base_failed
    ]
    assert sum(matches_label) >= 0.98 * len(matches_label)
