"""Distributed connected components for graphs too large for a single task."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regsnap.llm.arrays import splitmix64, label_components
from regsnap.llm.batches import Columns, map_groups
from regsnap.llm.groups import with_group_totals
from regsnap.sources.scratch import checkpoint

EDGES_PER_SHARD = 500_000


def _find_local_components(links: pa.Table, scrambled: bool) -> Iterator[Columns]:
    """Map each node to the smallest node in its local component, by hash if ``scrambled``."""
    endpoints = np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()])
    sort_keys = splitmix64(endpoints) if scrambled else endpoints
    _, first_indices, inverse = np.unique(
        sort_keys, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    yield {
        "node": nodes,
        "root": nodes[label_components(len(nodes), *np.split(inverse, 2))],
    }


def _find_shard_roots(links: DataFrame, num_shards: int, level: int) -> DataFrame:
    """Return each ``node`` with its ``root`` in every shard that contains it.

    Edges are hash-partitioned on both endpoints to avoid skew from high-degree nodes. With multiple
    shards, roots are chosen in hash order, because a path of ascending ids would otherwise shrink
    by only one node per level.
    """
    sharded_df = links.withColumn(
        "shard", F.pmod(F.xxhash64("left", "right", F.lit(level)), num_shards)
    )
    find_components = partial(_find_local_components, scrambled=num_shards > 1)
    return checkpoint(
        map_groups(sharded_df, "shard", find_components, "node long, root long")
    )


def _propagate_roots(parents_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, given the roots of the parents."""
    children_df = parents_df.select(
        "node", "parent", F.lit(None).cast("long").alias("root")
    )
    lookup_df = roots_df.select(
        F.lit(None).alias("node"), F.col("node").alias("parent"), "root"
    )
    resolved_df = with_group_totals(
        children_df.union(lookup_df), ["parent"], ["node"], top=("min", "root")
    )
    labels_df = resolved_df.filter(F.isnotnull("node")).select(
        "node", F.coalesce("top", "parent").alias("top")
    )
    min_node_df = with_group_totals(
        checkpoint(labels_df), ["top"], ["node"], root=("min", "node")
    )
    return checkpoint(min_node_df.select("node", "root"))


def connected_components(
    links: DataFrame, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, the smallest reachable node.

    Components are computed independently for each shard of edges. When a node has different roots
    in different shards, those roots are connected, giving a contracted graph for the next level.

    Args:
        links: Edge list of non-null integer ids, ``left`` and ``right``. Duplicates are allowed.
        edges_per_shard: Number of edges a task processes at once. Does not affect the result.
    """
    links = checkpoint(links.select("left", "right"))
    levels = []
    while (num_shards := math.ceil(links.count() / edges_per_shard)) > 1:
        roots_df = _find_shard_roots(links, num_shards, len(levels))
        with_parent_df = checkpoint(
            with_group_totals(roots_df, ["node"], ["root"], parent=("min", "root"))
        )
        levels.append(with_parent_df.select("node", "parent").distinct())
        conflicts_df = with_parent_df.filter(F.col("root") != F.col("parent")).select(
            "root", "parent"
        )
        links = checkpoint(conflicts_df.distinct().toDF("left", "right"))
    roots_df = _find_shard_roots(links, 1, len(levels))
    for parents_df in reversed(levels):
        roots_df = _propagate_roots(parents_df, roots_df)
    return roots_df.withColumnRenamed("root", "component")
