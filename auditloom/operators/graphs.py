"""Shortest paths, reachability and connected components using iterative joins.

Edges are DataFrames with ``source`` and ``target`` columns. Each iteration is checkpointed to
scratch storage, which truncates lineage and limits recomputation after executor loss to one
iteration. There is no depth limit.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from auditloom.operators.joins import fan_out_join, skew_join
from auditloom.sources.scratch import Scratch

# A join of up to this many rows is cheaper than the extra iterations needed to avoid it.
CHEAP_JOIN_ROWS = 5_000_000
# Most searches finish within this many iterations, before shortcut edges are worth building.
_SINGLE_HOP_PASSES = 3


def shortest_paths(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the minimum hop count as ``depth`` from each ``source`` to each reachable ``target``.

    Self-pairs are excluded. Once all distances up to n are known, any longer shortest path has a
    known prefix of exactly n hops. Each iteration extends only those prefixes, by known paths of up
    to n hops, so a chain takes a logarithmic number of iterations.
    """
    is_self_loop = col("source") == col("target")
    direct_edges = edges.filter(~is_self_loop).select("source", "target").distinct()
    paths = scratch.table(direct_edges.withColumn("depth", lit(1)))
    max_depth = 1
    while True:
        frontier = paths.filter(col("depth") == max_depth)
        prefixes = frontier.select("source", col("target").alias("via"))
        suffixes = paths.withColumnRenamed("source", "via")
        stride, join_rows = _choose_stride(prefixes, suffixes, max_depth)
        if not join_rows:
            return paths

        joined = fan_out_join(
            prefixes, suffixes.filter(col("depth") <= stride), "via", join_rows
        )
        extended = joined.select(
            "source", "target", (col("depth") + max_depth).alias("depth")
        )
        candidates = paths.unionByName(extended.filter(~is_self_loop))
        shortest = candidates.groupBy("source", "target").agg(
            F.min("depth").alias("depth")
        )
        paths = scratch.table(shortest, superseding=paths)
        max_depth = max_depth + stride


def find_reachable_nodes(
    edges: DataFrame, start_nodes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Pair each ``source`` in ``start_nodes`` with every reachable ``target``, including itself.

    Uses breadth-first search, so only pairs in the result are enumerated. For deep searches, each
    node also gets shortcuts of 2, 4, 8 and more hops along one of its edges (pointer jumping). A
    chain then needs a logarithmic number of iterations and edges per node.
    """
    hops = edges.select(col("source").alias("via"), "target")
    visited = start_nodes.select(
        "source", col("source").alias("target"), lit(0).alias("found_in")
    )
    visited = scratch.table(visited.distinct())
    shortcuts = _select_one_edge_per_node(hops)
    for iteration in count(1):
        frontier = visited.filter(col("found_in") == iteration - 1).select(
            "source", "target"
        )
        if frontier.isEmpty():
            return visited.drop("found_in")
        if iteration > _SINGLE_HOP_PASSES:
            doubled = skew_join(shortcuts.toDF("start", "via"), shortcuts, ["via"])
            shortcuts = scratch.table(
                doubled.select(col("start").alias("via"), "target")
            )
            hops = hops.union(shortcuts)
        neighbors = fan_out_join(frontier.toDF("source", "via"), hops, "via")
        neighbors = neighbors.select("source", "target", lit(iteration))
        grouped = visited.union(neighbors).groupBy("source", "target")
        visited = scratch.table(
            grouped.agg(F.min("found_in").alias("found_in")), superseding=visited
        )


def strongly_connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the representative of its strongly connected ``component``.

    Representatives are omitted, and the transitive closure is never materialized. Each iteration
    contracts low-degree nodes (a constant fraction of a chain) and prunes nodes with no incoming or
    no outgoing edges. The remaining graph is split by searches from pivots. Contracted nodes are
    then restored in reverse order: each is assigned to the component in which it has both a
    predecessor and a successor.
    """
    edges = (
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    contractions = []
    for seed in count():
        marked = scratch.table(_mark_edges_for_contraction(edges, seed))
        statuses = {status for (status,) in marked.select("fate").distinct().collect()}
        edges = marked.filter("fate = 'stays'").drop("fate")
        if "enters" in statuses and "leaves" in statuses:
            in_edges = (
                marked.filter("fate = 'enters'").drop("fate").toDF("source", "node")
            )
            out_edges = (
                marked.filter("fate = 'leaves'").drop("fate").toDF("node", "target")
            )
            contractions.append(skew_join(in_edges, out_edges, ["node"]))
            edges = (
                edges.unionByName(contractions[-1].drop("node"))
                .filter("source != target")
                .distinct()
            )
        elif statuses == {"stays"} or "stays" not in statuses:
            break

    components = _find_components_by_pivot(edges, scratch)
    for shortcuts in reversed(contractions):
        for endpoint in ("source", "target"):
            shortcuts = skew_join(
                shortcuts, components.toDF(endpoint, "component"), [endpoint], "left"
            )
            shortcuts = shortcuts.withColumn(
                endpoint, coalesce("component", endpoint)
            ).drop("component")
        restored_nodes = (
            shortcuts.filter("source = target").select("node", "source").distinct()
        )
        components = scratch.table(components.union(restored_nodes))
    return components


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that node's own row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and neighbors are only aggregated
    to their minimum, so high-degree nodes are not a bottleneck.
    """
    undirected_edges = scratch.table(
        edges.filter(col("source") != col("target"))
        .select(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
        .distinct()
        .withColumn("moved", lit(True))
    )
    while not undirected_edges.filter("moved").isEmpty():
        undirected_edges = scratch.table(
            _small_star(_large_star(undirected_edges)), superseding=undirected_edges
        )
    return undirected_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _choose_stride(
    prefixes: DataFrame, suffixes: DataFrame, max_depth: int
) -> tuple[int, int]:
    """Return the number of hops to extend the prefixes by, and the row count of that join.

    In a dense graph, a long stride finds the same paths repeatedly, which makes naive doubling
    cubic. The stride is therefore capped at twice the cost of the equivalent single-hop joins, or
    at ``CHEAP_JOIN_ROWS`` rows if that is larger.
    """
    prefix_counts = prefixes.groupBy("via").count()
    rows_by_depth = dict(
        skew_join(suffixes, prefix_counts, ["via"])
        .groupBy("depth")
        .agg(F.sum("count"))
        .collect()
    )
    join_rows = 0
    for depth, row_count in sorted(rows_by_depth.items()):
        if join_rows + row_count > max(2 * depth * rows_by_depth[1], CHEAP_JOIN_ROWS):
            return depth - 1, join_rows
        join_rows += row_count
    return max_depth, join_rows


def _select_one_edge_per_node(edges: DataFrame) -> DataFrame:
    """Select one outgoing edge per node, among those whose target also has an outgoing edge."""
    candidates = skew_join(
        edges, edges.select("via").distinct().toDF("target"), ["target"]
    )
    return candidates.groupBy("via").agg(
        min_by("target", xxhash64("target")).alias("target")
    )


def _mark_edges_for_contraction(edges: DataFrame, seed: int) -> DataFrame:
    """Add each edge's contraction status as ``fate``.

    The status is ``enters`` or ``leaves`` for edges into or out of a contracted node, ``goes`` for
    pruned edges and ``stays`` otherwise. A node is contracted if that does not increase the edge
    count and its seeded hash is lower than those of all its neighbors.
    """
    adjacency = edges.select("source", "target", lit(False))
    adjacency = adjacency.union(edges.select("target", "source", lit(True))).toDF(
        "node", "other", "is_in"
    )
    in_degree = count_if("is_in")
    out_degree = count_if(~col("is_in"))
    has_min_hash = xxhash64(lit(seed), "node") < F.min(xxhash64(lit(seed), "other"))
    is_pruned = in_degree * out_degree == 0
    is_contracted = has_min_hash & (in_degree * out_degree <= in_degree + out_degree)
    nodes = adjacency.groupBy("node").agg(is_pruned, is_contracted)
    for endpoint in ("source", "target"):
        edges = skew_join(
            edges,
            nodes.toDF(endpoint, f"{endpoint}_is_dead", f"{endpoint}_is_bypassed"),
            [endpoint],
        )
    status = (
        when(col("source_is_dead") | col("target_is_dead"), "goes")
        .when(col("source_is_bypassed"), "leaves")
        .when(col("target_is_bypassed"), "enters")
        .otherwise("stays")
    )
    return edges.select("source", "target", status.alias("fate"))


def _find_components_by_pivot(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Find the strongly connected components of a dense graph by forward-backward search.

    A pivot's component is the intersection of its forward and backward reachable sets. No other
    component crosses the boundary of either set, so edges that do are removed (Fleischer et al.,
    "On identifying strongly connected components in parallel", 2000).
    """
    components = edges.limit(0).toDF("node", "component")
    while not edges.isEmpty():
        weak_components = connected_components(edges, scratch).groupBy("component")
        pivots = weak_components.agg(min_by("node", xxhash64("node")).alias("source"))
        reversed_edges = edges.select(
            col("target").alias("source"), col("source").alias("target")
        )
        reachability = (
            find_reachable_nodes(edges, pivots, scratch)
            .withColumn("side", lit(1))
            .union(
                find_reachable_nodes(reversed_edges, pivots, scratch).withColumn(
                    "side", lit(-1)
                )
            )
            .groupBy("target")
            .agg(F.sum("side").alias("side"), F.min("source").alias("pivot"))
        )
        members = reachability.filter("side = 0 AND target != pivot").select(
            "target", "pivot"
        )
        components = scratch.table(components.union(members))
        for endpoint in ("source", "target"):
            edges = skew_join(
                edges,
                reachability.drop("pivot").toDF(endpoint, f"{endpoint}_side"),
                [endpoint],
                "left",
            )
        remaining_edges = edges.filter(
            "source_side <=> target_side AND NOT source_side <=> 0"
        )
        edges = scratch.table(remaining_edges.select("source", "target"))
    return components


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbor, if any."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbors, ["low"], "left").select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other lower neighbors to that node's minimum neighbor."""
    is_min_neighbor = col("low") == col("smallest")
    return (
        skew_join(edges, _get_min_neighbors(edges), ["high"])
        .select(
            when(is_min_neighbor, col("high")).otherwise(col("low")).alias("high"),
            col("smallest").alias("low"),
            (col("moved") | ~is_min_neighbor).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
