"""Joins that broadcast only after a size check and otherwise fall back to a skew-resistant plan."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from cratecast.operators.sizes import (
    estimated_bytes,
    is_plain_scan,
    estimate_task_count,
)
from cratecast.operators.skew import find_skewed_groups
from cratecast.session import broadcast_bytes, task_count
from cratecast.sources.scratch import materialize

TILE_ROWS = 256

# Salt buckets are hash-partitioned, so several are needed per task to balance the load.
PIECES_PER_TASK = 8


class DuplicateKeyError(ValueError):
    """Raised when a table that must have one row per key contains duplicate keys."""


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a table's estimated size is within the broadcast threshold."""
    return estimated_bytes(table) <= broadcast_bytes(table.sparkSession)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes the size check; otherwise leave the join strategy to Spark."""
    return broadcast(table) if fits_broadcast(table) else table


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed facts to a lookup table with few rows per key.

    Broadcasts the lookup table if it is small enough, and otherwise uses `skew_join`.
    """
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return skew_join(facts, lookup, keys, how)


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a shuffle join that spreads the facts of each skewed key over multiple tasks.

    If `facts` is a plain scan, skewed keys are detected and salted, and only their lookup rows are replicated
    for each salt. Facts produced by a join or shuffle would have to be computed twice to detect skew,
    so their large partitions are left for adaptive query execution (AQE) to split.
    """
    skewed_groups = (
        find_skewed_groups(facts.select(*keys), keys) if is_plain_scan(facts) else None
    )
    if skewed_groups is None:
        return facts.join(lookup, list(keys), how)
    num_salts = when(
        skewed_groups.contains, PIECES_PER_TASK * task_count(facts.sparkSession)
    ).otherwise(1)
    hashable_columns = [
        name for name, data_type in facts.dtypes if "map<" not in data_type
    ]
    salted_facts = facts.withColumn("_salt", pmod(F.hash(*hashable_columns), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_hash(
    existing: DataFrame, small_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose hash of `columns` matches a row of `small_df`, without a shuffle.

    Hash collisions can give false positives. The hashes of `small_df` are broadcast, so the caller must check its size.
    """
    row_hash = xxhash64(*columns).alias("_fingerprint")
    candidates = existing.select("*", row_hash).join(
        broadcast(small_df.select(row_hash)), "_fingerprint", "semi"
    )
    return candidates.drop("_fingerprint")


def null_safe_anti_join(
    incoming: DataFrame, existing: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that match no existing row on `columns`, treating nulls as equal."""
    join_key = struct(*columns).alias("_row")
    return (
        incoming.select("*", join_key)
        .join(existing.select(join_key), "_row", "left_anti")
        .drop("_row")
    )


def require_unique(table: DataFrame, key: str) -> DataFrame:
    """Return the table, or raise `DuplicateKeyError` if it has duplicate keys, which would fan out a join."""
    if (
        duplicates := table.groupBy(key)
        .count()
        .filter(col("count") > 1)
        .limit(5)
        .collect()
    ):
        raise DuplicateKeyError(
            f"{key} repeats, for example {[row[key] for row in duplicates]}"
        )
    return table


def complete_grid(
    left: DataFrame,
    right: DataFrame,
    pair_values: DataFrame | None = None,
    deal: bool = True,
) -> DataFrame:
    """Cross join `left` and `right`, for results that inherently need the full Cartesian product.

    Each side's first column is its key. `pair_values` has both keys; its other columns are added to matching pairs.

    The right side is hashed into tiles of about TILE_ROWS rows. Each left row is joined to each tile once, carrying
    its pair values for that tile as a map, so the product is exploded last and is never shuffled.

    The left rows are first repartitioned over enough tasks for the output. `deal=False` skips this when the right
    side is a single broadcast tile and there are no `pair_values`, which suits output that is aggregated immediately.
    """
    left_key = left.columns[0]
    right_key = right.columns[0]
    right = materialize(right)
    num_tiles = max(1, math.ceil(right.count() / TILE_ROWS))
    num_tasks = min(
        task_count(left.sparkSession), num_tiles * estimate_task_count(left)
    )
    tile_id = pmod(F.hash(right_key), lit(num_tiles)).alias("_tile")

    left_tiled = left.withColumn("_tile", explode(sequence(lit(0), lit(num_tiles - 1))))
    can_broadcast = fits_broadcast(right)
    if pair_values is not None or (can_broadcast and (deal or num_tiles > 1)):
        left_tiled = left_tiled.repartition(num_tasks, left_key, "_tile")
    if pair_values is not None:
        values = struct(*pair_values.drop(left_key, right_key).columns)
        by_right_key = map_from_entries(collect_list(struct(right_key, values))).alias(
            "_known"
        )
        left_tiled = left_tiled.join(
            pair_values.groupBy(left_key, tile_id).agg(by_right_key),
            [left_key, "_tile"],
            "left",
        )

    right_tiles = right.groupBy(tile_id).agg(
        collect_list(struct(*right.columns)).alias("_members")
    )
    if can_broadcast:
        joined = left_tiled.join(broadcast(right_tiles), "_tile")
    else:
        num_salts = math.ceil(PIECES_PER_TASK * num_tasks / num_tiles)
        left_tiled = left_tiled.withColumn(
            "_lane", pmod(xxhash64(left_key), lit(num_salts)).cast("int")
        )
        right_tiles = right_tiles.withColumn(
            "_lane", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        joined = left_tiled.repartition(num_tasks, "_tile", "_lane").join(
            right_tiles.hint("merge"), ["_tile", "_lane"]
        )

    grid = joined.select("*", inline("_members"))
    if pair_values is None:
        return grid.select(*left.columns, *right.columns)
    enriched = grid.withColumn("_found", try_element_at("_known", col(right_key)))
    return enriched.select(*left.columns, *right.columns, "_found.*")
