"""Iterative graph operators. Iterations checkpoint to scratch space to truncate lineage; only the result is kept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.frames import project, union_by_name
from cuadre.operators.joins import skew_aware_join
from cuadre.sources.scratch import materialize, spooling

# An unresolved node is inlined only if its frontier has at most this many internal nodes.
NARROW_FRONTIER_THRESHOLD = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by one of its members.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the smallest hash, reseeded each iteration. The graph shrinks by a constant factor per iteration,
    so a chain of any length converges in a logarithmic number of iterations.
    """
    with spooling() as checkpoint:
        edges = edges.toDF("node", "other")
        edges = checkpoint(edges.union(edges.select("other", "node")))
        mappings = []
        while not mappings or not edges.isEmpty():
            representative = F.least(
                F.min(_random_priority("other", len(mappings))),
                _random_priority("node", len(mappings)),
            )
            mapping = checkpoint(
                edges.groupBy("node").agg(representative["node"].alias("component"))
            )
            contracted = _relabel(_relabel(edges, "node", mapping), "other", mapping)
            edges = checkpoint(contracted.where("node <> other").distinct())
            mappings.append(mapping)

        labels = mappings.pop()
        while len(mappings) > 1:
            labels = checkpoint(_relabel(mappings.pop(), "component", labels))
        return materialize(
            _relabel(mappings[0], "component", labels) if mappings else labels
        )


def _random_priority(column: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), column).alias("lot"), F.col(column).alias("node")
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the values of ``column`` with their labels, leaving unmatched values unchanged."""
    labelled = skew_aware_join(
        df, labels.toDF(column, "label"), column, spread_by=df.columns
    )
    return labelled.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def expand_to_leaves(edges: DataFrame) -> DataFrame:
    """Expand weighted edges (``root``, ``node``, ``weight``) to leaf nodes, multiplying weights along each path.

    Returns one row per ``root`` and ``leaf``, with ``weight`` summed over all paths and the maximum ``depth``.
    A root that reaches a cycle gets a single row with ``cyclic`` set to true.

    Each iteration replaces an edge to an internal node with that node's outgoing edges. Inlining unresolved
    nodes too halves a chain per iteration; limiting this to narrow frontiers keeps a large cycle from expanding
    into all pairs of its nodes. If an iteration resolves no root, all remaining roots must reach a cycle.
    """
    with spooling() as checkpoint:
        direct_edges = checkpoint(
            edges.groupBy("root", "node").agg(
                F.sum("weight").cast("double").alias("weight")
            )
        )
        internal_nodes = project(
            direct_edges.select("root").distinct(), node="root", is_inner=F.lit(True)
        )
        paths = skew_aware_join(
            direct_edges.withColumn("depth", F.lit(1)),
            internal_nodes,
            "node",
            spread_by="root",
        )
        paths = checkpoint(paths.fillna(False, ["is_inner"]))

        prev_unresolved_count = None
        while (unresolved_count := _count_frontier_nodes(paths).count()) not in (
            0,
            prev_unresolved_count,
        ):
            paths, prev_unresolved_count = (
                checkpoint(_expand_once(paths)),
                unresolved_count,
            )

        cyclic_roots = _count_frontier_nodes(paths).select("root")
        resolved_paths = skew_aware_join(
            paths, cyclic_roots, "root", "left_anti", spread_by="node"
        )
        leaves = project(
            resolved_paths,
            root="root",
            leaf="node",
            weight="weight",
            depth="depth",
            cyclic=F.lit(False),
        )
        return materialize(
            union_by_name([leaves, cyclic_roots.withColumn("cyclic", F.lit(True))])
        )


def _count_frontier_nodes(paths: DataFrame) -> DataFrame:
    """Count the internal nodes left to expand for each unresolved root."""
    return paths.where("is_inner").groupBy("root").agg(F.count("*").alias("width"))


def _expand_once(paths: DataFrame) -> DataFrame:
    wide_frontier_roots = _count_frontier_nodes(paths).where(
        F.col("width") > NARROW_FRONTIER_THRESHOLD
    )
    outgoing_edges = project(
        skew_aware_join(
            paths, wide_frontier_roots, "root", "left_anti", spread_by="node"
        ),
        node="root",
        onward=F.struct("node", "weight", "depth", "is_inner"),
    )
    expanded = project(
        skew_aware_join(
            paths.where("is_inner"), outgoing_edges, "node", spread_by="root"
        ),
        root="root",
        node=F.coalesce("onward.node", "node"),
        weight=F.col("weight") * F.coalesce("onward.weight", F.lit(1.0)),
        # Inside a cycle the depth doubles each iteration and may overflow; such rows are dropped later.
        depth=F.try_add("depth", F.coalesce("onward.depth", F.lit(0))),
        is_inner=F.coalesce("onward.is_inner", "is_inner"),
    )
    return (
        union_by_name([paths.where("NOT is_inner"), expanded])
        .groupBy("root", "node", "is_inner")
        .agg(F.sum("weight").alias("weight"), F.max("depth").alias("depth"))
    )
