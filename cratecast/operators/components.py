"""Connected components by iterative graph contraction.

Each task runs union-find on its own edges and roots every local component at the node with the lowest random
priority. Each node takes the lowest-priority root (`leader`) found by any task, and the graph is contracted to
those roots. Every iteration shrinks the graph by at least a constant factor, regardless of its diameter (Lacki,
Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018).
"""

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from cratecast.operators.joins import lookup_join
from cratecast.sources.scratch import materialize

# Bounds memory per task: about a million edges with Spark's default Arrow batch size.
BATCHES_PER_MERGE = 100
# More edges per task means fewer iterations.
EDGES_PER_TASK = 500_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` to `nodes` (column `node`): an id shared by all nodes connected through `edges` (`a`, `b`)."""
    return _replace_with_roots(
        nodes.withColumn("component", col("node")),
        "component",
        find_component_roots(materialize(edges)),
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each `node` in the materialized edges (`a`, `b`) with the root of its component (`leader`)."""
    node_roots = None
    for seed in count():
        local_roots = materialize(
            _find_local_roots(edges.coalesce(edges.count() // EDGES_PER_TASK + 1), seed)
        )
        node_roots = (
            local_roots
            if node_roots is None
            else materialize(_replace_with_roots(node_roots, "leader", local_roots))
        )
        if local_roots.filter("disputed").isEmpty():
            break
        contracted_edges = _replace_with_roots(
            _replace_with_roots(edges, "a", local_roots), "b", local_roots
        ).filter(col("a") != col("b"))
        edges = materialize(
            contracted_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    return node_roots.select("node", "leader")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` in `edges` with its root (`leader`) and whether tasks found conflicting roots (`disputed`).

    If there are no conflicts, both endpoints of every edge share a root, so the algorithm has converged.
    """

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_MERGE)):
            a, b, a_priority, b_priority = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            node_ids, first_indices, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            priority_order = np.argsort(
                np.concatenate([a_priority, b_priority])[first_indices]
            )
            node_ids = node_ids[priority_order]
            endpoints = np.argsort(priority_order)[endpoints].reshape(2, -1)
            parent = np.arange(len(node_ids))
            while (endpoints[0] != endpoints[1]).any():
                np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
                while (parent != parent[parent]).any():
                    parent = parent[parent]
                endpoints = parent[endpoints]
            yield pa.record_batch({"node": node_ids, "leader": node_ids[parent]})

    a = col("a").cast("long")
    b = col("b").cast("long")
    prioritised_edges = edges.select(
        a, b, xxhash64(a, lit(seed)), xxhash64(b, lit(seed))
    )
    candidate_roots = prioritised_edges.mapInArrow(
        union_find, "node bigint, leader bigint"
    )
    return candidate_roots.groupBy("node").agg(
        min_by("leader", xxhash64("leader", lit(seed))).alias("leader"),
        (F.min("leader") != F.max("leader")).alias("disputed"),
    )


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their roots, leaving isolated nodes unchanged."""
    joined_df = lookup_join(
        df,
        roots.select(col("node").alias(column), col("leader").alias("_leader")),
        [column],
    )
    return joined_df.withColumn(column, coalesce("_leader", column)).drop("_leader")
