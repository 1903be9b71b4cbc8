"""Connected components for arbitrarily large graphs with 64-bit integer node IDs."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.arrays import mix64
from shopstrata.operators.joins import lookup_join
from shopstrata.session import materialise


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of nodes ``a`` and ``b``. Each label is the smallest node in its component."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents := labels[labels], labels):
            labels = parents
    return labels


def components(edges: DataFrame, edges_per_task: int = 1_000_000) -> DataFrame:
    """Return the ``component`` label of each ``node`` connected to another node by an edge (``a``, ``b``).

    Each iteration hash-partitions the edges into shards of about ``edges_per_task``. Every shard labels its
    local components with a random member, every node takes its lowest-ranked candidate label, and edges
    within a label are contracted. The graph shrinks by a constant factor per iteration, regardless of
    path length or node degree. The label mappings are then composed in reverse order.
    """
    label_mappings = []
    for seed in count():
        edges = materialise(
            edges.filter("a <> b")
            .selectExpr("least(a, b) a", "greatest(a, b) b")
            .distinct(),
            "links",
        )
        num_shards = max(1, math.ceil(edges.count() / edges_per_task))
        label_mappings.append(
            labels := materialise(
                _assign_component_labels(edges, num_shards, seed), "names"
            )
        )
        if num_shards == 1:
            break
        relabelled = lookup_join(edges, labels.toDF("a", "new_a"), "a", spread_by="b")
        relabelled = lookup_join(
            relabelled, labels.toDF("b", "new_b"), "b", spread_by="a", profile=edges
        )
        edges = relabelled.selectExpr("new_a a", "new_b b")

    resolved = label_mappings.pop()
    for labels in reversed(label_mappings):
        joined = lookup_join(
            labels,
            resolved.toDF("component", "final"),
            "component",
            "left",
            spread_by="node",
        )
        resolved = materialise(
            joined.selectExpr("node", "coalesce(final, component) component"), "names"
        )
    return resolved


def _assign_component_labels(edges: DataFrame, num_shards: int, seed: int) -> DataFrame:
    def label_shard(shard: pa.Table) -> pa.Table:
        nodes = np.concatenate([shard["a"].to_numpy(), shard["b"].to_numpy()])
        ranks = mix64(nodes.view(np.uint64) ^ np.uint64(seed)).view(np.int64)
        ranks, first_indices, inverse = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        labels = merge_labels(np.arange(len(ranks)), *inverse.reshape(2, -1))
        return pa.table(
            {
                "node": nodes[first_indices],
                "name": nodes[first_indices[labels]],
                "draw": ranks[labels],
            }
        )

    sharded = edges.withColumn("share", F.pmod(F.xxhash64("a", "b"), F.lit(num_shards)))
    candidates = sharded.groupBy("share").applyInArrow(
        label_shard, "node long, name long, draw long"
    )
    return candidates.groupBy("node").agg(F.min_by("name", "draw").alias("component"))
