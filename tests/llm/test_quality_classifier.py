from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    conflicting_columns,
    documents,
    prose,
    read_table,
)
from viewledger.llm import queries
from viewledger.llm.crf import fit, forward_backward
from viewledger.llm.quality_classifier import fit_line_model, score_quality
from viewledger.session import create_small_dataframe


def junk(count, seed):
    """Generate low-quality text by deliberately corrupting prose with symbols."""
    return prose(count, seed).replace(" ", "$$$ ")


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(n, (prose if n % 2 else junk)(160, n)) for n in range(80)] + EDGE_CASE_ROWS,
    )
    invalid_labels = [
        (None, 1),
        (9004, None),
        (9005, 7),
        (9006, 0),
        (9006, 1),
        (555, 1),
    ]
    return fit_line_model(
        docs,
        labels(
            spark, [(n, n % 2) for n in range(80)] * 2 + invalid_labels + [(9001, 0)]
        ),
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 1, 6, 9])
    emissions = rng.normal(size=9)
    transitions = rng.normal(size=(2, 2))
    marginals = np.zeros(9)
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for start, end in pairwise(offsets):
        paths = list(product((0, 1), repeat=end - start))
        weights = np.exp(
            [
                emissions[start:end] @ path
                + sum(transitions[pair] for pair in pairwise(path))
                for path in paths
            ]
        )
        log_partition += np.log(weights.sum())
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[start:end] += probability * np.array(path)
            for pair in pairwise(path):
                transition_counts[pair] += probability
    for actual, expected in zip(
        forward_backward(emissions, transitions, offsets),
        (marginals, transition_counts, log_partition),
    ):
        assert actual == pytest.approx(expected)


def test_fit_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(0)
    y_true = np.repeat(rng.integers(2, size=300), 10)
    features = (y_true + rng.normal(size=3000))[:, None]
    offsets = np.arange(0, 3001, 30)
    y_pred = fit(features, y_true, offsets).marginals(features, offsets) > 0.5
    assert np.mean(y_pred == y_true) > np.mean((features[:, 0] > 0.5) == y_true) + 0.1


def test_lines_are_labelled_and_weighted_by_length(spark, model):
    rows = [
        (1, prose(200, "a")),
        (2, junk(200, "b")),
        (3, f"{prose(120, 'c')}\n\n{junk(80, 'd')}\n{prose(120, 'e')}"),
    ]
    good, bad, mixed = (
        score_quality(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert (good.predicted, good.bad_lines, bad.predicted, bad.bad_lines) == (
        1,
        [],
        0,
        [0, 1, 2, 3, 4],
    )
    assert mixed.bad_lines == [4, 5]
    assert mixed.score == pytest.approx(
        1 - len(junk(80, "d")) / len(mixed.text), abs=0.05
    )


def test_edge_case_rows_are_scored(spark, model):
    result = score_quality(
        documents(spark, EDGE_CASE_ROWS, **conflicting_columns("score", "predicted")),
        model,
    ).collect()
    assert len(result) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in result
    )
    assert {row.score for row in result if row.doc_id in (9001, 9002, 9003)} == {0}
    assert {row.predicted for row in result if row.doc_id in (None, 9006, -7)} == {1}
    assert_passed_through(result)
    assert score_quality(documents(spark, []), model).collect() == []


def test_model_fitted_without_labels_returns_neutral_score(spark):
    docs = documents(spark, [(1, prose(50, 1))])
    assert (
        score_quality(docs, fit_line_model(docs, labels(spark, []))).first().score
        == 0.5
    )


def test_held_out_recall_is_high_for_both_classes(spark, sample_dir):
    quality_by_id = {
        row["doc_id"]: row["quality"] for row in read_table(sample_dir, "labels")
    }
    held_out = queries.quality_scores(spark, sample_dir).filter("held_out").collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if quality_by_id.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, small_dir, tmp_path):
    flipped_label_expr = (
        "IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    )
    queries.read_table(spark, small_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, small_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert sorted(queries.quality_scores(spark, tmp_path).collect()) == sorted(
        queries.quality_scores(spark, small_dir).collect()
    )
