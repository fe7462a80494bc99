"""Connected components using a distributed union-find.

Edges and results are tables with two long columns, ``node`` and ``root``. Each task runs union-find on its local
edges and emits one edge per node. Shuffling by node then co-locates each node's roots, and pointer jumping moves
each node to its root's root. No step groups by root, so a giant component is never concentrated in one task, and
the number of iterations is logarithmic in the length of the longest chain.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.batches import rebatch_by_group
from starwright.operators.joins import Lookup, look_up
from starwright.sources.scratch import Stage

LINK_SCHEMA = "node long, root long"


def union_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[children], "root": nodes[parent[children]]})


def find_roots(
    edges: DataFrame, stage: Stage, links_per_task: int = 500_000
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component."""
    forest = stage(edges)
    num_edges = forest.count()
    if num_edges == 0:
        return forest
    num_partitions = ceil(num_edges / links_per_task)
    while True:
        by_node = forest.repartition(num_partitions, "node").sortWithinPartitions(
            "node"
        )
        forest = stage(
            by_node.mapInArrow(partial(_union_batches, 2 * links_per_task), LINK_SCHEMA)
        )
        if _is_flat(forest):
            return forest
        parents = stage(
            forest.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        )
        with_grandparents = look_up(forest, [Lookup(parents, ["root"])], ["node"])
        forest = with_grandparents.select(
            "node", F.coalesce("onward", "root").alias("root")
        )


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, salt_cols: Iterable[str]
) -> DataFrame:
    """Add a ``root`` column for the node in ``node_col``, defaulting to the node itself if it is not in ``roots``."""
    joined = look_up(
        df,
        [Lookup(roots.withColumnRenamed("node", node_col), [node_col])],
        list(salt_cols),
    )
    return joined.withColumn("root", F.coalesce("root", node_col))


def _union_batches(
    rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_group(batches, "node", rows):
        yield union_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_flat(forest: DataFrame) -> bool:
    """Return whether the forest has converged: every node has exactly one root, and no root has a parent."""
    roles = forest.selectExpr("stack(2, node, 1, root, 0) AS (id, is_child)")
    return (
        roles.groupBy("id")
        .agg(F.expr("sum(is_child) + max(1 - is_child) AS roles"))
        .filter("roles > 1")
        .count()
        == 0
    )
