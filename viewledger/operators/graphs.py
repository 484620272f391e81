"""Connected components and shortest paths, with an iteration count that is logarithmic in chain length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.lookup import lookup_join
from viewledger.sources.scratch import ScratchSpace, keep

# Graphs with at most this many edges are aggregated into a single row and searched with array functions.
SMALL_GRAPH_MAX_EDGES = 512


def connected_components(edge_df: DataFrame) -> DataFrame:
    """Label each `node` in the (`source`, `target`) edge list with the smallest node in its connected `component`.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step increases the edge count, and neighbours are only aggregated, never collected.
    """
    edges = edge_df.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    ).filter("high > low")
    # Iterate until the edge set stops changing. A checksum detects convergence for any node type.
    metric_exprs = {"edges": "count(*)", "checksum": "bit_xor(xxhash64(high, low))"}
    with ScratchSpace(edge_df.sparkSession) as scratch:
        edges, metrics = scratch.keep_measured(edges.distinct(), metric_exprs)
        previous_metrics = None
        while metrics["edges"] and metrics != previous_metrics:
            previous_metrics = metrics
            edges, metrics = scratch.keep_measured(
                _small_star(scratch.keep(_large_star(edges))), metric_exprs
            )
        return keep(
            edges.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            ).distinct()
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, "low", "left", spread_by=["high"])
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup_join(edges, min_neighbours, "high", spread_by=["low"])
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def shortest_path_lengths(
    edges: DataFrame,
    graph_col: str,
    start: str,
    max_bfs_edges: int = SMALL_GRAPH_MAX_EDGES,
) -> DataFrame:
    """Return the minimum `hops` from `start` to every reachable `node` in each directed graph.

    `edges` needs the graph ID column `graph_col` and the string columns `source` and `target`. It is read repeatedly.
    """
    large_graphs = (
        edges.groupBy(graph_col)
        .count()
        .filter(f"count > {max_bfs_edges}")
        .select(graph_col)
    )
    if large_graphs.isEmpty():
        return _breadth_first_search(edges, graph_col, start)
    large_graphs = keep(large_graphs)
    return _breadth_first_search(
        edges.join(large_graphs, graph_col, "left_anti"), graph_col, start
    ).unionByName(
        _search_by_pointer_jumping(
            edges.join(large_graphs, graph_col, "left_semi"), graph_col, start
        )
    )


def _breadth_first_search(edges: DataFrame, graph_col: str, start: str) -> DataFrame:
    """Run a breadth-first search per graph. Each step appends the frontier's unvisited neighbours as a new level."""
    neighbours_sql = "transform(filter(links, l -> array_contains(element_at(levels, -1), l.source)), l -> l.target)"
    step_sql = f"(levels, _) -> array_append(levels, array_except({neighbours_sql}, flatten(levels)))"
    return (
        edges.groupBy(graph_col)
        .agg(
            F.collect_list(F.struct("source", "target")).alias("links"),
            F.lit(start).alias("start"),
        )
        .selectExpr(
            graph_col,
            f"posexplode(aggregate(links, array(array(start)), {step_sql})) AS (hops, nodes)",
        )
        .selectExpr(graph_col, "explode(nodes) AS node", "hops")
    )


def _search_by_pointer_jumping(
    edges: DataFrame, graph_col: str, start: str
) -> DataFrame:
    """Relax distances using pointer jumping, which doubles the jump length along non-branching paths.

    Every jump represents a real path, so distances are never underestimated. When long jumps stop improving them, the
    jumps are reset to the original edges. If those bring no improvement either, the distances are optimal.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        unit_edges = scratch.keep(
            edges.selectExpr(graph_col, "source", "target", "1 AS length").distinct()
        )
        distances = unit_edges.select(
            graph_col, F.lit(start).alias("node"), F.lit(0).alias("hops")
        ).distinct()
        jumps = unit_edges
        while True:
            distances, metrics = scratch.keep_measured(
                _relax_distances(distances, jumps, graph_col),
                {"improved": "count_if(improved)"},
            )
            if metrics["improved"]:
                jumps = scratch.keep(_double_jumps(jumps, graph_col))
            elif jumps is unit_edges:
                return keep(distances.drop("improved"))
            else:
                jumps = unit_edges


def _relax_distances(
    distances: DataFrame, jumps: DataFrame, graph_col: str
) -> DataFrame:
    candidates = distances.withColumnRenamed("node", "source").join(
        jumps, [graph_col, "source"]
    )
    return (
        distances.selectExpr(graph_col, "node", "hops", "hops AS former")
        .union(candidates.selectExpr(graph_col, "target", "hops + length", "NULL"))
        .groupBy(graph_col, "node")
        .agg(
            F.min("hops").alias("hops"),
            F.expr("NOT min(hops) <=> min(former) AS improved"),
        )
    )


def _double_jumps(jumps: DataFrame, graph_col: str) -> DataFrame:
    unique_successors = (
        jumps.groupBy(graph_col, "source")
        .agg(
            F.count("*").alias("ways"),
            F.min("target").alias("beyond"),
            F.min("length").alias("further"),
        )
        .filter("ways = 1")
        .withColumnRenamed("source", "target")
    )
    return lookup_join(
        jumps, unique_successors, [graph_col, "target"], "left", spread_by=["source"]
    ).selectExpr(
        graph_col,
        "source",
        "coalesce(beyond, target) AS target",
        "length + coalesce(further, 0) AS length",
    )
