"""Sharding by vector bin packing, which balances bytes, tokens and rows together.

Each group is assigned to the shard that maximises the dot product of the group's load and the shard's residual
capacity (Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011). This heuristic is
sequential, so only a bounded number of large groups are assigned on the driver. The rest are hash-partitioned into
buckets (the `lane` column), and each bucket is packed independently into its share of the remaining capacity.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    xxhash64,
)

from cratecast.functions.numeric import coalesce_zero
from cratecast.llm.batches import columns_to_numpy
from cratecast.llm.corpus import WHITE_SPACE, text_or_empty, split_non_empty
from cratecast.operators.joins import skew_join, lookup_join
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import create_small_table

LOAD_METRICS = ("size", "tokens", "rows")
LANE_GROUPS = 2048
MAX_DRIVER_GROUPS = 10_000
# A group is large if it exceeds this fraction of the load that one bucket contributes to one shard.
LARGE_GROUP_FRACTION = 0.25
# Slots are numbered per block, so that no task has to sort a whole shard.
BLOCK_ROWS, MIN_BLOCKS = 1_000_000, 64


def shard_documents(
    documents: DataFrame,
    shards: int,
    group: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Return the `shard`, zero-based `slot`, `size`, `tokens` and `text_crc32` for each (`doc_id`, `text`) row.

    Rows with the same `group` key (the text by default) go to the same shard. `size` is the text's length in UTF-8
    bytes plus one for a separator, and `tokens` defaults to the word count. Balancing bytes takes priority: a shard
    exceeds an equal share only when a group fits in no shard. Slots are ordered by a hash of the id, which spreads a
    group's rows across its shard.

    A null text is treated as empty, and null group keys form a single group. Duplicate rows and rows with a null id
    each get their own slot. The result does not depend on partitioning. Other columns are ignored, and empty input
    gives empty output.
    """
    text = text_or_empty("text")
    stats_df = documents.select(
        col("doc_id").cast("long"),
        (octet_length(text).cast("long") + 1).alias("size"),
        coalesce_zero(
            size(split_non_empty(text, WHITE_SPACE)) if tokens is None else tokens
        )
        .cast("long")
        .alias("tokens"),
        crc32(text.cast("binary")).alias("text_crc32"),
        # A hash collision is harmless: it only puts two groups in the same shard.
        xxhash64(text if group is None else group).alias("group"),
    )
    stats_df = materialize(stats_df)
    load_aggs = (
        F.sum("size").alias("size"),
        F.sum("tokens").alias("tokens"),
        count("*").alias("rows"),
    )
    assignments_df = _assign_groups_to_shards(
        materialize(stats_df.groupBy("group").agg(*load_aggs)), shards
    )
    sharded_df = materialize(skew_join(stats_df, assignments_df, ["group"], "inner"))
    return _with_slots(sharded_df, shards).select(
        "doc_id", "shard", "slot", "size", "tokens", "text_crc32"
    )


def place(loads: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return the shard index for each load, given one row of `capacity` per shard.

    Loads are assigned greedily, in descending order of their largest normalised dimension.
    """
    scale = np.maximum(capacity.mean(axis=0), 1e-9)
    demands = loads / scale
    residual = capacity / scale
    shard_ids = np.empty(len(loads), np.int32)
    for index in np.argsort(-demands.max(axis=1), kind="stable"):
        demand = demands[index]
        fits = residual[:, 0] >= demand[0]
        shard_ids[index] = np.argmax(
            np.where(fits, residual @ demand, -np.inf) if fits.any() else residual[:, 0]
        )
        residual[shard_ids[index]] -= demand
    return shard_ids


def _assign_groups_to_shards(groups_df: DataFrame, shards: int) -> DataFrame:
    """Return the assigned `shard` for each `group`."""
    n_groups, *totals = groups_df.agg(
        count("*"), *(coalesce_zero(F.sum(metric)) for metric in LOAD_METRICS)
    ).first()
    n_buckets = n_groups // LANE_GROUPS + 1
    dominant_share = greatest(
        *(
            col(metric) / max(total, 1)
            for metric, total in zip(LOAD_METRICS, totals, strict=True)
        )
    )
    large_groups = groups_df.filter(
        dominant_share * n_buckets * shards > LARGE_GROUP_FRACTION
    ).orderBy(dominant_share.desc(), "group")
    large_groups = large_groups.limit(MAX_DRIVER_GROUPS).toArrow()

    loads = np.column_stack(columns_to_numpy(large_groups, *LOAD_METRICS))
    capacity = np.tile(np.divide(totals, shards), (shards, 1))
    shard_ids = place(loads, capacity)
    np.subtract.at(capacity, shard_ids, loads)
    records = pa.table({"group": large_groups["group"], "shard": shard_ids}).to_pylist()
    driver_assignments_df = create_small_table(
        groups_df.sparkSession, records, "group long, shard int"
    )
    capacity_shares = capacity.clip(1e-9) / capacity.clip(1e-9).sum(axis=0)

    def assign_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("group")
        bucket_loads = np.column_stack(columns_to_numpy(bucket, *LOAD_METRICS))
        # Rotate the shard order per bucket so ties break differently and overflow does not accumulate in one shard.
        shard_order = np.roll(
            np.arange(shards, dtype=np.int32), bucket["lane"][0].as_py()
        )
        positions = place(
            bucket_loads, capacity_shares[shard_order] * bucket_loads.sum(axis=0)
        )
        return pa.table({"group": bucket["group"], "shard": shard_order[positions]})

    remaining_df = groups_df.join(
        broadcast(driver_assignments_df), "group", "anti"
    ).withColumn("lane", pmod("group", lit(n_buckets)))
    return (
        remaining_df.groupBy("lane")
        .applyInArrow(assign_bucket, driver_assignments_df.schema)
        .union(driver_assignments_df)
    )


def _with_slots(sharded_df: DataFrame, shards: int) -> DataFrame:
    row_hash = xxhash64("doc_id", "group")
    blocked_df = sharded_df.withColumn(
        "block",
        pmod(
            row_hash, lit(max(MIN_BLOCKS, sharded_df.count() // shards // BLOCK_ROWS))
        ),
    )
    block_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("block")
    ) - col("count")
    offsets_df = materialize(
        blocked_df.groupBy("shard", "block")
        .count()
        .select("shard", "block", block_offset.alias("before"))
    )
    rank = row_number().over(
        Window.partitionBy("shard", "block").orderBy(row_hash, "text_crc32", "tokens")
    )
    ranked_df = blocked_df.withColumn("rank", rank)
    return lookup_join(ranked_df, offsets_df, ["shard", "block"]).withColumn(
        "slot", col("before") + col("rank") - 1
    )
