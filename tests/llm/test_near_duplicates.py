import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_passed_through,
    assert_same,
    conflicting_columns,
    documents,
    read_table,
    words,
)
from viewledger.llm import near_duplicates, queries
from viewledger.llm.near_duplicates import (
    FAN_OUT,
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from viewledger.llm.shingles import children


def brute_force_duplicates(rows, shingle_size):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets, labels = [get_shingles(text) for _, text in rows], list(
        range(len(rows))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            labels[i] != labels[j]
            and left
            and 9 * len(left & right) >= 4 * (len(left) + len(right))
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(rows, labels)
            if other_label == label and other_id is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None), doc_id == min(
            member_ids, default=None
        )


def edited(tokens, n_edits, seed):
    rng = random.Random(seed)
    edited_tokens = list(tokens)
    for _ in range(n_edits):
        edited_tokens[rng.randrange(len(edited_tokens))] = f"edit{rng.randrange(3)}"
    return " ".join(edited_tokens)


def test_clusters_threshold_pairs_transitive_matches_and_edge_cases(spark):
    tokens = [f"w{n}" for n in range(200)]
    rows = [
        (1, " ".join(tokens[:104])),
        (2, " ".join(tokens[:84])),
        (3, "\n".join(tokens[:68]).upper()),
        (4, " ".join(tokens[:55])),
        (5, "two words"),
        (6, "Two\twords "),
        (7, "two words more"),
        (8, ""),
        (None, "two words"),
        *EDGE_CASE_ROWS,
    ]
    clusters = (
        cluster_near_duplicates(
            documents(spark, rows, **conflicting_columns("member", "nodes"))
        )
        .drop("text_key")
        .collect()
    )
    assert_same(clusters, brute_force_duplicates(rows, 5))
    assert [
        row.component_id
        for row in sorted(row for row in clusters if row.doc_id in range(1, 9))
    ] == [1, 1, 1, 4, 5, 5, 7, 8]


def test_splitting_oversized_nodes_preserves_clusters(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(near_duplicates, "LEAF_WEIGHT", 16)
    original_branch = near_duplicates._branch
    branch_calls = []
    monkeypatch.setattr(
        near_duplicates,
        "_branch",
        lambda *args: branch_calls.append(1) or original_branch(*args),
    )
    rows = [(n, edited(words(150, "loose"), 1 + n % 5, n)) for n in range(150)]
    rows += [
        (n, edited(words(150, "tight"), 4 if n % 30 == 0 else 1, n))
        for n in range(150, 300)
    ]
    clusters = (
        cluster_near_duplicates(documents(spark, rows)).drop("text_key").collect()
    )
    assert_same(clusters, brute_force_duplicates(rows, 5))
    assert branch_calls and 2 < sum(row.kept for row in clusters) < 150


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(recall=0.9), SimilarityConfig(min_percent=50, recall=0.99)],
)
def test_pairs_at_threshold_meet_configured_recall(similarity):
    n_pairs = 20_000
    n_shared = similarity.min_percent // 5
    rng = np.random.default_rng(0)
    shingle_hashes = rng.integers(2**63, size=(n_pairs, 20), dtype=np.uint64)
    pair_ids, nodes = np.repeat(np.arange(n_pairs), similarity.trees), np.tile(
        np.arange(similarity.trees, dtype=np.uint64), n_pairs
    )
    for _ in range(4):
        left, right = (
            children(
                shingle_hashes[pair_ids, :size].ravel(),
                size * np.arange(len(pair_ids) + 1),
                nodes,
                FAN_OUT,
                similarity.tokens_per_branch,
            )
            for size in (20, n_shared)
        )
        pair_ids, nodes = pair_ids[np.nonzero(left == right)[0]], left[left == right]
    assert len(set(pair_ids)) >= similarity.recall * n_pairs


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = " ".join(words(100, 1))
    rows = [(3, text), (2, text + " more"), (2, text + " more"), (4, None), (5, None)]
    deduplicated = drop_near_duplicates(
        documents(spark, rows, **conflicting_columns("kept", "text_key", "_identity"))
    ).collect()
    assert sorted(row.doc_id for row in deduplicated) == [2, 4, 5]
    assert_passed_through(deduplicated, "kept", "text_key", "_identity")


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_clusters(spark, sample_dir):
    rows = [(doc["doc_id"], doc["text"]) for doc in read_table(sample_dir, "documents")]
    assert_same(
        queries.near_duplicate_components(spark, sample_dir).collect(),
        brute_force_duplicates(rows, 4),
    )
