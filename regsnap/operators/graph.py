"""Multi-source traversal of a directed graph to any depth.

Lineage graphs are mostly long chains and wide fan-outs of single-parent nodes. Such a node is
reachable from exactly the same origins as its parent, so it is first mapped to its *anchor*: the
nearest ancestor that is an origin or does not have exactly one parent. Pointer jumping does this in
a number of iterations logarithmic in the chain length. The search then runs on the contracted graph
of anchors, which shortens it and avoids repeating a root's origins across its fan-out.

Counting origins needs one row per anchor and origin, which around a *hub* (a high-degree anchor)
would be a cross product of its upstream and downstream nodes. Origins are therefore propagated
individually only as far as the first hubs. Origins that stop at the same hubs reach the same nodes
from there, so they continue as one group (the ``party`` column), weighted by its size.

Edges have the columns ``source`` and ``target``; origins have ``node``. Each iteration stores only
its changes, and every join uses a :class:`Lookup`, so a hub's edges never land in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.functions.keys import row_digest, aggregate_fingerprint
from regsnap.operators.lookup import Lookup
from regsnap.operators.reshape import alias_columns, union_all
from regsnap.sources.scratch import checkpoint

# Anchors with at least this many edges are treated as hubs. The value does not affect results.
HUB_DEGREE_THRESHOLD = 32


def _assign_anchors(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``node``, ``anchor`` and ``distance`` for the nodes that an origin might reach."""
    parents = edges.select(F.col("target").alias("node"), "source")
    is_origin = F.count("*") > F.count("source")
    is_resolved = F.col("settled")
    nodes = Lookup(
        parents.unionByName(origins, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            (is_origin | (F.count("source") > 1)).alias("settled"),
            F.min("source").alias("up"),
        )
        .select(
            "node",
            F.when(is_resolved, F.col("node")).otherwise(F.col("up")).alias("anchor"),
            (~is_resolved).cast("long").alias("distance"),
            "settled",
        ),
        "node",
    )
    previous_count = None
    pending_count = nodes.entries.filter(~is_resolved).count()
    # Chains rooted at a parentless non-origin drop out of the join. Chains rooted in a closed
    # cycle never resolve, so stop once an iteration makes no progress.
    while pending_count and pending_count != previous_count:
        pending = (
            nodes.entries.filter(~is_resolved)
            .drop("settled")
            .toDF("climber", "node", "climbed")
        )
        jumped = nodes.join(pending).select(
            "climber", "anchor", F.col("climbed") + F.col("distance"), "settled"
        )
        nodes = Lookup(
            nodes.entries.filter(is_resolved).union(jumped).hint("rebalance"), "node"
        )
        previous_count = pending_count
        pending_count = nodes.entries.filter(~is_resolved).count()
    return nodes.entries.filter(is_resolved).drop("settled")


def _build_anchor_edges(edges: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the shortest contracted edge from each anchor ``node`` to each anchor ``target``.

    A non-anchor node shares its only parent's anchor, so its incoming edge is dropped.
    """
    anchor_lookup = Lookup(anchors, "node")
    incoming_edges = anchor_lookup.join(edges.toDF("source", "node")).select(
        "source", "anchor"
    )
    return checkpoint(
        anchor_lookup.join(incoming_edges.toDF("node", "target"))
        .filter(F.col("anchor") != F.col("target"))
        .groupBy(F.col("anchor").alias("node"), "target")
        .agg((F.min("distance") + 1).alias("length"))
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node", "traveller").agg(F.min("way").alias("way"))


def _find_shortest_paths(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest path per ``node`` and ``traveller`` as ``way`` (``hops``, ``origin``)."""
    frontier = Lookup(_keep_shortest_paths(starts), "node")
    visited = [frontier.entries]
    extended_path = F.col("way").withField("hops", F.col("way.hops") + F.col("length"))
    while frontier.count:
        expanded = frontier.join(edges).withColumns(
            {"node": F.col("target"), "way": extended_path}
        )
        candidates = Lookup(_keep_shortest_paths(expanded), "node", "traveller")
        if not candidates.count:
            break
        existing = candidates.keep(union_all(visited)).withColumnRenamed("way", "rival")
        compared = candidates.entries.unionByName(
            existing, allowMissingColumns=True
        ).groupBy(candidates.keys)
        compared = compared.agg(
            F.min("way").alias("way"), F.min("rival").alias("rival")
        )
        is_better = F.isnull("rival") | (F.col("way") < F.col("rival"))
        frontier = Lookup(compared.filter(is_better).drop("rival"), "node")
        visited.append(frontier.entries)
    return _keep_shortest_paths(union_all(visited))


def _find_shortest_paths_with_counts(starts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest path (``way``) and origin count (``weight``) per ``node`` and group."""
    degrees = (
        edges.select(F.explode(F.array("node", "target")).alias("node"))
        .groupBy("node")
        .count()
    )
    hubs = Lookup(
        degrees.filter(F.col("count") >= HUB_DEGREE_THRESHOLD).select("node"), "node"
    )
    origin_paths = checkpoint(
        _find_shortest_paths(starts, checkpoint(hubs.exclude(edges)))
    )

    hub_paths = hubs.keep(origin_paths).withColumn(
        "digest", row_digest([origin_paths.schema["node"]])
    )
    hub_sets = checkpoint(
        hub_paths.groupBy("traveller").agg(
            aggregate_fingerprint("digest").alias("hubs")
        )
    )
    groups = hub_sets.groupBy("hubs").agg(
        F.struct(F.min("traveller"), F.count("*").alias("size"))
    )
    group_lookup = Lookup(
        Lookup(groups.toDF("hubs", "party"), "hubs").join(hub_sets), "traveller"
    )
    group_starts = group_lookup.join(hub_paths).select(
        "node", F.col("party").alias("traveller"), "way"
    )
    group_paths = _find_shortest_paths(group_starts, edges).withColumnRenamed(
        "traveller", "party"
    )

    # Avoid double counting: a group's size includes members that also reach the node individually.
    individual_paths = group_lookup.join(origin_paths, "left").select(
        "node", "party", "way", F.lit(0).alias("size")
    )
    all_paths = individual_paths.union(
        group_paths.withColumn("size", F.col("party.size"))
    )
    weight = F.greatest(F.max("size"), F.count_if(F.col("size") == 0))
    return all_paths.groupBy("node", "party").agg(
        F.min("way").alias("way"), weight.alias("weight")
    )


def find_downstream_nodes(
    edges: DataFrame, origins: DataFrame, *, count_origins: bool = False
) -> DataFrame:
    """Return every node reachable from an origin, including the origins themselves.

    Duplicate edges, self-loops and cycles do not cause double counting.

    Returns:
        ``node``, the minimum ``hops`` from an origin and that ``origin``, with ties broken by the
        smallest origin. With ``count_origins``, also ``origin_count``, the number of origins that
        reach the node.
    """
    edges = edges.select("source", "target").filter(F.col("source") != F.col("target"))
    edges = checkpoint(edges.distinct())
    origins = checkpoint(origins.select("node").distinct())
    anchors = _assign_anchors(edges, origins)
    initial_path = F.struct(
        F.lit(0).cast("long").alias("hops"), F.col("node").alias("origin")
    )
    search_key = F.col("node") if count_origins else F.lit(0)
    find_paths = (
        _find_shortest_paths_with_counts if count_origins else _find_shortest_paths
    )
    count_aggs = {"origin_count": F.sum("weight")} if count_origins else {}
    starts = origins.withColumns({"traveller": search_key, "way": initial_path})
    reachable = (
        find_paths(starts, _build_anchor_edges(edges, anchors))
        .groupBy(F.col("node").alias("anchor"))
        .agg(F.min("way").alias("way"), *alias_columns(count_aggs))
    )
    hops = (F.col("way.hops") + F.col("distance")).cast("int").alias("hops")
    return (
        Lookup(reachable, "anchor")
        .join(anchors)
        .select("node", hops, "way.origin", *count_aggs)
    )
