"""Near-duplicate document clustering using a chosen-path set similarity join.

The join follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each of several
independent trees recursively splits a node's documents by node-specific MinHash tokens, until nodes are small enough
for an all-pairs comparison. Every edge is verified against the full shingle sets.

Splitting never shrinks a large group of near duplicates, so an oversized node is first compared with its most central
member, the pivot. Members that match the pivot already form one cluster. If few unmatched members remain, they are
compared with the node slice by slice; the node is split again only if many remain. Candidate pairs are never
materialized: comparisons emit one edge per member.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewledger.llm.arrays import (
    flatten_lists,
    list_array,
    sizes_to_offsets,
    struct_array,
)
from viewledger.llm.frames import (
    make_arrow_udf,
    text_key,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    written_steps,
)
from viewledger.llm.shingles import children, merge_similar_sets, build_shingle_sets
from viewledger.operators.graphs import connected_components
from viewledger.sources.scratch import ScratchSpace, keep

# Maximum total weight of a leaf node. A document's weight ranges from 1 to HEAVIEST, based on its shingle count.
LEAF_WEIGHT = 256
HEAVIEST, SHINGLES_PER_WEIGHT = 32, 2048
# Children per node, and the minimum probability that a pair at the similarity threshold collides on a given branch.
FAN_OUT, TOGETHER = 4, 0.4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Documents match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `min_percent`.
    A pair exactly at the threshold is found with probability `recall` regardless of tree depth, and more similar pairs
    with higher probability.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 100 * TOGETHER <= self.min_percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                f"needs shingles of a word or more, {100 * TOGETHER:.0f} to 100 percent and a recall below 1"
            )

    @property
    def tokens_per_branch(self) -> int:
        return int(math.log(TOGETHER) / math.log(min(self.min_percent, 95) / 100))

    @property
    def trees(self) -> int:
        """Number of trees needed to reach `recall`, modeling the nodes that contain a pair as a branching process."""
        collision_prob, extinction_prob = (
            self.min_percent / 100
        ) ** self.tokens_per_branch, 0.5
        for _ in range(200):
            extinction_prob = (
                1 - collision_prob + collision_prob * extinction_prob
            ) ** FAN_OUT
        return next(
            n_trees
            for n_trees in count(1)
            if extinction_prob**n_trees <= 1 - self.recall
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns one row per input row, with only `doc_id`, `text_key`, `n_shingles`, `component_id` (the minimum id in the
    connected component) and `kept` (whether that is the row's own id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle.

    Null texts and texts without words match nothing. Matching uses only the text, so duplicate rows get the same
    result. `component_id` is null only if the component has no non-null id. Empty input returns no rows.
    """
    keyed_docs = docs.select(
        "doc_id", text_key().alias("text_key"), text_or_empty().alias("text")
    )
    with written_steps(docs.sparkSession) as scratch:
        doc_nodes = scratch.keep(_compute_tree_nodes(keyed_docs, similarity))
        distinct_texts = scratch.keep(
            doc_nodes.filter("n_shingles > 0")
            .groupBy("text_key", "n_shingles")
            .agg(F.min("doc_id").alias("first_id"), F.first("nodes").alias("nodes"))
            .withColumn("member", F.monotonically_increasing_id())
        )
        components = connected_components(
            _build_similarity_edges(keyed_docs, distinct_texts, similarity, scratch)
        )
        matched_texts = distinct_texts.join(components, F.expr("member = node"))
        min_ids = scratch.keep(
            matched_texts.groupBy("component").agg(F.min("first_id").alias("least_id"))
        )
        clusters = distinct_texts.join(
            components.join(min_ids, "component"), F.expr("member = node"), "left"
        )
        clusters = scratch.keep(
            clusters.selectExpr("text_key", "coalesce(least_id, first_id) AS class_id")
        )
        return keep(
            doc_nodes.join(clusters, "text_key", "left")
            .selectExpr(
                "doc_id",
                "text_key",
                "n_shingles",
                "coalesce(class_id, doc_id) AS component_id",
            )
            .withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document of each cluster, with all its columns, deduplicated by id and text."""
    representatives = cluster_near_duplicates(docs, similarity).filter("kept")
    join_key = unique_column_name(docs, "_identity")
    deduped = docs.withColumn(
        join_key, F.struct("doc_id", text_key().alias("text_key"))
    ).dropDuplicates([join_key])
    return deduped.join(
        representatives.select(F.struct("doc_id", "text_key").alias(join_key)),
        join_key,
        "left_semi",
    ).drop(join_key)


def _compute_tree_nodes(
    keyed_docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replace `text` with `n_shingles` and `nodes`, the text's first-level nodes across all trees."""
    width = similarity.shingle_words
    n_trees = similarity.trees
    n_tokens = similarity.tokens_per_branch

    def compute_initial_nodes(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, width)
        sizes = np.diff(offsets)
        nonempty_offsets = np.unique(offsets)
        roots = [
            np.full(len(nonempty_offsets) - 1, tree, np.uint64)
            for tree in range(n_trees)
        ]
        nodes = np.hstack(
            [
                children(shingles, nonempty_offsets, root, FAN_OUT, n_tokens)
                for root in roots
            ]
        ).view(np.int64)
        return struct_array(
            n_shingles=sizes,
            nodes=list_array(
                nodes.ravel(), sizes_to_offsets((sizes > 0) * n_trees * FAN_OUT)
            ),
        )

    return with_struct_fields(
        keyed_docs,
        make_arrow_udf(compute_initial_nodes, "n_shingles long, nodes array<long>")(
            "text"
        ),
    ).drop("text")


def _build_similarity_edges(
    keyed_docs: DataFrame,
    distinct_texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build edges between members (distinct texts) that connect every similar pair sharing a path in some tree."""
    weight = F.expr(
        f"least(1 + n_shingles DIV {SHINGLES_PER_WEIGHT}, {HEAVIEST}) AS weight"
    )
    members = distinct_texts.select("member", weight, F.explode("nodes").alias("node"))
    is_oversized = f"load > {LEAF_WEIGHT}"
    needs_split = f"outside > {LEAF_WEIGHT}"
    sets, edge_dfs, bucket_dfs = None, [], []
    for depth in count():
        nodes, metrics = scratch.keep_measured(
            _find_shared_nodes(members), {"crowded": f"any({is_oversized})"}
        )
        members = scratch.keep(members.join(nodes, "node"))
        if sets is None:
            sets = scratch.keep(
                _compute_shingle_sets(
                    keyed_docs,
                    distinct_texts.join(members, "member", "left_semi"),
                    similarity,
                )
            )
        leaf_members = members.filter(f"NOT {is_oversized}")
        bucket_dfs.append(
            leaf_members.select(
                _bucket_key(depth, "least"), "member", F.col("member").alias("class")
            )
        )
        if not metrics["crowded"]:
            break
        oversized = members.filter(is_oversized)
        oversized = scratch.keep(
            oversized.join(scratch.keep(_select_pivots(oversized)), "node")
        )
        edge_dfs.append(
            pivot_matches := scratch.keep(_match_to_pivots(oversized, sets, similarity))
        )
        unmatched_weights, metrics = scratch.keep_measured(
            _unmatched_node_weights(oversized, pivot_matches),
            {"open": f"any({needs_split})"},
        )
        members_to_slice = oversized.join(
            unmatched_weights.filter(f"NOT {needs_split}"), "node", "left_semi"
        )
        bucket_dfs.append(_slices(members_to_slice, pivot_matches, depth))
        if not metrics["open"]:
            break
        members_to_split = oversized.join(
            unmatched_weights.filter(needs_split), "node", "left_semi"
        )
        members = scratch.keep(_branch(members_to_split, sets, similarity))
    bucket_edges = _compare_within_buckets(
        reduce(DataFrame.union, bucket_dfs), sets, similarity
    )
    return reduce(DataFrame.union, edge_dfs, bucket_edges)


def _find_shared_nodes(members: DataFrame) -> DataFrame:
    """Return nodes with multiple members, with their total weight (`load`) and minimum member id (`least`)."""
    aggregations = (
        F.sum("weight").alias("load"),
        F.min("member").alias("least"),
        F.count("*").alias("size"),
    )
    return members.groupBy("node").agg(*aggregations).filter("size > 1").drop("size")


def _compute_shingle_sets(
    keyed_docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def shingle_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = build_shingle_sets(texts, similarity.shingle_words)
        return list_array(shingles.view(np.int64), offsets)

    texts = keyed_docs.dropDuplicates(["text_key"]).join(candidates, "text_key")
    return texts.select(
        "member", make_arrow_udf(shingle_batch, "array<long>")("text").alias("shingles")
    )


def _select_pivots(oversized: DataFrame) -> DataFrame:
    """Select each node's `pivot`: the member in the most oversized nodes, i.e. the least modified near duplicate."""
    centrality = oversized.groupBy("member").count()
    return (
        oversized.join(centrality, "member")
        .groupBy("node")
        .agg(F.expr("max_by(member, (count, member)) AS pivot"))
    )


def _match_to_pivots(
    oversized: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    return (
        oversized.select("member", "pivot")
        .distinct()
        .join(sets, "member")
        .join(sets.toDF("pivot", "central"), "pivot")
        .filter(
            f"{100 + similarity.min_percent}L * size(array_intersect(shingles, central))"
            f" >= {similarity.min_percent}L * (size(shingles) + size(central))"
        )
        .select("member", "pivot")
    )


def _unmatched_node_weights(
    oversized: DataFrame, pivot_matches: DataFrame
) -> DataFrame:
    """Sum the weights of members that don't match their pivot, per node. Omitted nodes are fully resolved."""
    return (
        oversized.join(pivot_matches, ["member", "pivot"], "left_anti")
        .groupBy("node")
        .agg(F.sum("weight").alias("outside"))
    )


def _bucket_key(depth: int, *key_cols: str) -> Column:
    """Build the key that groups nodes into comparison buckets.

    Nodes with the same minimum member or pivot contain mostly the same documents, so they share a bucket. A member can
    be in `FAN_OUT` times as many nodes at each depth, so the bucket count grows at the same rate to limit bucket size.
    """
    return F.xxhash64(
        F.lit(depth), F.pmod("node", F.lit(FAN_OUT**depth)), *key_cols
    ).alias("bundle")


def _slices(oversized: DataFrame, pivot_matches: DataFrame, depth: int) -> DataFrame:
    """Bucket each slice of a node's pivot matches (already one cluster) with all of the node's unmatched members."""
    slice_ids = F.expr(
        "IF(inside, array(pmod(xxhash64(member), slices)), sequence(0, slices - 1))"
    )
    return (
        oversized.join(
            pivot_matches.withColumn("inside", F.lit(True)), ["member", "pivot"], "left"
        )
        .withColumn(
            "slices",
            F.expr(f"shiftleft(1L, CAST(ceil(log2(load / {LEAF_WEIGHT})) AS int))"),
        )
        .withColumn("slice", F.explode(slice_ids))
        .select(
            _bucket_key(depth, "pivot", "slices", "slice"),
            "member",
            F.expr("IF(inside, pivot, member) AS class"),
        )
    )


def _branch(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compute_child_nodes(shingle_lists: pa.Array, nodes: pa.Array) -> pa.Array:
        (shingles, offsets), parents = flatten_lists(
            shingle_lists
        ), nodes.to_numpy().view(np.uint64)
        child_nodes = children(
            shingles.view(np.uint64),
            offsets,
            parents,
            FAN_OUT,
            similarity.tokens_per_branch,
        )
        return list_array(
            child_nodes.view(np.int64).ravel(), FAN_OUT * np.arange(len(offsets))
        )

    child_nodes = make_arrow_udf(compute_child_nodes, "array<long>")("shingles", "node")
    return members.join(sets, "member").select(
        "member", "weight", F.explode(child_nodes).alias("node")
    )


def _compare_within_buckets(
    buckets: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_bucket(bucket: pa.Table) -> pa.Table:
        old_labels = bucket["class"].to_numpy()
        new_labels = merge_similar_sets(
            *flatten_lists(bucket["shingles"].combine_chunks()),
            old_labels,
            similarity.min_percent,
        )
        return pa.table(
            {
                "source": old_labels[old_labels != new_labels],
                "target": new_labels[old_labels != new_labels],
            }
        )

    return (
        buckets.distinct()
        .join(sets, "member")
        .groupBy("bundle")
        .applyInArrow(compare_bucket, "source long, target long")
    )
