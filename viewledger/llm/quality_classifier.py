"""Document quality scoring with a conditional random field (CRF) that labels each line good or bad.

The model is trained on a bounded sample. Scoring reads every line of every document and requires no shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    list_array,
    parent_indices,
    concat_ranges,
    mix64,
    struct_array,
)
from viewledger.llm.crf import LinearChainCRF, fit
from viewledger.llm.frames import make_arrow_udf, text_or_empty, with_struct_fields
from viewledger.llm.line_features import FEATURES, extract_line_features

# Lines are sampled in consecutive runs from one document, and the runs are concatenated into training sequences.
RUN_LINES, CHAIN_LINES = 8, 32


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 30_000,
) -> LinearChainCRF:
    """Fit the model on a hash-based sample of `labels` (`doc_id`, `quality`: 1 for good, 0 for bad).

    The sample has at most `max_documents` labeled documents and `max_lines` of their lines; only those lines' features
    are collected to the driver. Concatenating runs from different documents into one sequence exposes the model to
    label transitions, which whole documents never contain. Lines inherit their document's label. A bad document can
    still contain good lines, so its shorter lines are relabeled if an initial model classifies them as good in
    isolation, and the model is then refitted.

    Labels that are null, neither 0 nor 1, conflicting or without a matching document are ignored, and duplicates count
    once. If no valid labels remain, the model assigns every line a probability of 0.5.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter("quality = highest")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    featurize_udf = make_arrow_udf(
        _featurize_batch,
        "array<struct<turn: long, features: array<double>, shorter: boolean>>",
    )
    lines = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "quality",
            F.inline(featurize_udf(text_or_empty(), F.xxhash64("doc_id", "text"))),
        )
        .orderBy("turn")
        .limit(max_lines)
        .toArrow()
    )
    features = (
        lines["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    chain_offsets = np.append(np.arange(0, len(lines), CHAIN_LINES), len(lines))
    weak_labels = lines["quality"].to_numpy().astype(np.int64)
    predicted_good = (
        fit(features, weak_labels, chain_offsets).marginals(
            features, np.arange(len(lines) + 1)
        )
        > 0.5
    )
    return fit(
        features,
        weak_labels | (predicted_good & lines["shorter"].to_numpy()),
        chain_offsets,
    )


def score_quality(
    docs: DataFrame, model: LinearChainCRF, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the length-weighted mean probability that a document's lines are good.

    The score depends only on the text. Also adds `predicted` (1 if the score is at least `threshold`, else 0) and
    `bad_lines` (zero-based indices of lines more likely bad than good). Lines without words are skipped, and a text
    that is null or has no words scores 0. Rows are scored independently, including duplicates. Existing columns with
    the output names are overwritten. Empty input returns no rows.
    """
    scores = make_arrow_udf(
        partial(_score_batch, model), "score double, bad_lines array<int>"
    )(text_or_empty())
    return with_struct_fields(docs, scores).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _featurize_batch(texts: pa.Array, row_hashes: pa.Array) -> pa.Array:
    """Return each line's `features`, sampling order (`turn`), and whether it is `shorter` than its text's mean line."""
    lines = extract_line_features(texts)
    doc_indices = parent_indices(lines.offsets)
    features = pa.FixedSizeListArray.from_arrays(lines.features.ravel(), len(FEATURES))
    is_shorter = (
        lines.sizes * np.diff(lines.offsets)[doc_indices]
        < np.bincount(doc_indices, lines.sizes)[doc_indices]
    )
    run_indices, run_positions = np.divmod(
        concat_ranges(0, np.diff(lines.offsets)), RUN_LINES
    )
    sort_keys = (
        mix64((row_hashes.to_numpy()[doc_indices] + run_indices).view(np.uint64)).view(
            np.int64
        )
        + run_positions
    )
    return list_array(
        struct_array(turn=sort_keys, features=features, shorter=is_shorter),
        lines.offsets,
    )


def _score_batch(model: LinearChainCRF, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    good_probs = model.marginals(lines.features, lines.offsets)
    doc_indices = parent_indices(lines.offsets)
    sizes, good_sizes = (
        np.bincount(doc_indices, weights, len(texts))
        for weights in (lines.sizes, lines.sizes * good_probs)
    )
    is_bad = good_probs < 0.5
    return struct_array(
        # Round away floating-point differences that depend on how the texts were batched.
        score=np.round(good_sizes / np.maximum(sizes, 1), 9),
        bad_lines=list_array(
            lines.numbers[is_bad],
            np.searchsorted(doc_indices[is_bad], np.arange(len(texts) + 1)),
        ),
    )
