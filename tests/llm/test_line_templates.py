import math
import random
import re
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    prose,
    read_table,
    words,
)
from viewledger.llm import queries
from viewledger.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    find_recurring_templates,
)


def reference_clean_text(rows, config):
    """Yield the expected `(doc_id, clean_text, n_lines, n_dropped_lines)`, counting templates over distinct texts."""

    def mask_line(line):
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in re.findall(r"\S+", line, re.ASCII)
        )

    def get_field_keys(variant):
        return [
            (len(variant), variant[: config.leading_tokens], i, token)
            for i, token in enumerate(variant)
        ]

    texts_by_variant = defaultdict(set)
    support = defaultdict(int)
    texts_by_template = defaultdict(set)
    for _, text in rows:
        for variant in filter(None, map(mask_line, (text or "").split("\n"))):
            texts_by_variant[variant].add(text)
    for variant, texts in texts_by_variant.items():
        for field_key in get_field_keys(variant):
            support[field_key] += len(texts)

    def infer_template(variant):
        counts = [support[field_key] for field_key in get_field_keys(variant)]
        support_quantile = (
            sorted(counts)[-math.ceil(len(counts) * config.min_constant_percent / 100)]
            if counts
            else 0
        )
        if support_quantile < config.min_documents:
            return variant
        return tuple(
            token if n >= config.min_documents and 2 * n > support_quantile else "<*>"
            for token, n in zip(variant, counts)
        )

    for variant, texts in texts_by_variant.items():
        texts_by_template[infer_template(variant)] |= texts
    for doc_id, text in rows:
        lines = text.split("\n") if text else []
        clean_lines = [
            line
            for line in lines
            if len(texts_by_template[infer_template(mask_line(line))])
            < config.min_documents
        ]
        yield doc_id, "\n".join(clean_lines), len(lines), len(lines) - len(clean_lines)


def make_text_with_byline(n):
    return f"Posted by {words(1, n)[0]} in the weekly letter to all our readers on day {n}\n\n{prose(40, n)}"


def test_replaces_variable_fields_with_wildcards(spark):
    docs = documents(spark, [(n, make_text_with_byline(n)) for n in range(1, 6)])
    template = "Posted by <*> in the weekly letter to all our readers on day <*>"
    assert find_recurring_templates(docs).collect() == [(template, 5, 1)]
    assert_same(
        drop_template_lines(docs).select("doc_id", "clean_text").collect(),
        [(n, f"\n{prose(40, n)}") for n in range(1, 6)],
    )


def test_duplicate_texts_and_repeated_lines_within_a_text_count_once(spark):
    rows = [(n, make_text_with_byline(n % 4)) for n in range(20)] + [
        (20, "Again and again.\n" * 9)
    ]
    assert (
        drop_template_lines(documents(spark, rows)).filter("clean_text != text").count()
        == 0
    )


def test_keep_first_preserves_lines_in_first_text_and_its_duplicates(spark):
    rows = [
        *((n, make_text_with_byline(n)) for n in range(1, 6)),
        (None, make_text_with_byline(6)),
        (9, make_text_with_byline(1)),
    ]
    cleaned_df = drop_template_lines(documents(spark, rows), keep_first=True)
    assert sorted(
        row.doc_id for row in cleaned_df.filter("n_dropped_lines = 0").collect()
    ) == [1, 9]


def test_keep_first_preserves_near_duplicates_except_lines_first_seen_elsewhere(
    spark, as_if_huge
):
    article = prose(400, "article")
    notice = "A notice under many texts."
    bodies = {n: f"{article}\n{prose(8, n)}" for n in range(1, 7)} | {7: prose(400, 7)}
    rows = [
        (0, notice),
        *((n, f"{text}\n{notice}") for n, text in bodies.items()),
        (8, f"{article}\n{prose(900, 8)}"),
    ]
    cleaned_df = drop_template_lines(
        documents(spark, rows + EDGE_CASE_ROWS), keep_first=True
    )
    expected = [
        (0, notice),
        *bodies.items(),
        (8, prose(900, 8)),
        *((n, text or "") for n, text in EDGE_CASE_ROWS),
    ]
    assert_same(cleaned_df.select("doc_id", "clean_text").collect(), expected)


@pytest.mark.parametrize("tree", [TemplateConfig(), TemplateConfig(0, 50, 2)])
def test_random_lines_and_edge_cases_match_reference(spark, as_if_huge, tree):
    rng = random.Random(0)

    def make_random_line():
        return rng.choice([" ", "\t "]).join(
            rng.choices(
                "a b c d e f g7 @h".split(),
                [30, 9, 3, 1, 1, 1, 1, 1],
                k=rng.randrange(8),
            )
        )

    rows = [
        (n, "\n".join(make_random_line() for _ in range(5))) for n in range(120)
    ] + EDGE_CASE_ROWS
    result = drop_template_lines(
        documents(spark, rows, **conflicting_columns("line", "leaf", "n_lines")), tree
    ).collect()
    assert_same(
        [
            (row.doc_id, row.clean_text, row.n_lines, row.n_dropped_lines)
            for row in result
        ],
        reference_clean_text(rows, tree),
    )
    assert_passed_through(result, "line", "leaf")


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_query_matches_reference(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    assert_same(
        queries.template_line_removal(spark, sample_dir).collect(),
        reference_clean_text(rows, TemplateConfig()),
    )
