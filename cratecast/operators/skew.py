"""Detection of skewed keys, which have too many rows for one task, and isolation of their rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, lit, rand, xxhash64

from cratecast.functions.draws import SEED
from cratecast.operators.sizes import source_bytes, estimate_task_count
from cratecast.session import heavy_group_rows, task_count

SAMPLED_ROWS_AT_LIMIT = 200
# A deliberately low estimate of stored row size, used to skip sampling for sources too small to be skewed.
STORED_BYTES_PER_ROW = 1


@dataclass(frozen=True)
class SkewedGroups:
    """A predicate matching the rows of skewed groups, and their estimated total row count."""

    contains: Column
    rows: int


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], sampling_value: Column | None = None
) -> SkewedGroups | None:
    """Find groups larger than both the configured threshold and half the average rows per task, or return None.

    Sizes are estimated from the rows whose `sampling_value` (random by default) is below the sampling rate. The estimate
    affects only partitioning, never results. The number of skewed groups is always below twice the task count.
    """
    spark = df.sparkSession
    min_threshold = heavy_group_rows(spark)
    max_groups = 2 * task_count(spark)
    if source_bytes(df) / STORED_BYTES_PER_ROW <= min_threshold:
        return None
    sample_rate = min(1.0, SAMPLED_ROWS_AT_LIMIT / min_threshold)
    key_hash = xxhash64(lit(0), *keys)
    largest_groups = (
        df.filter(
            (rand(SEED) if sampling_value is None else sampling_value) < sample_rate
        )
        .select(key_hash.alias("fingerprint"))
        .rollup("fingerprint")
        .agg((count("*") / sample_rate).alias("size"))
        .orderBy(desc("size"))
        .limit(max_groups + 1)
    )
    group_sizes = dict(largest_groups.collect())
    threshold = max(min_threshold, group_sizes.pop(None, 0) / max_groups)
    skewed_sizes = {
        group: size for group, size in group_sizes.items() if size > threshold
    }
    return (
        SkewedGroups(key_hash.isin(*skewed_sizes), int(sum(skewed_sizes.values())))
        if skewed_sizes
        else None
    )


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split for per-key processing into non-skewed keys (`light`) and skewed keys (`heavy`), if any."""

    keys: Sequence[str]
    light: DataFrame
    heavy: DataFrame | None = None
    heavy_rows: int = 0

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], sampling_value: Column | None = None
    ) -> SkewSplit:
        """Split a DataFrame using `find_skewed_groups`."""
        skewed_groups = find_skewed_groups(
            df.select(*keys) if sampling_value is None else df, keys, sampling_value
        )
        if skewed_groups is None:
            return cls(keys, df)
        return cls(
            keys,
            df.filter(~skewed_groups.contains),
            df.filter(skewed_groups.contains),
            skewed_groups.rows,
        )

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> SkewSplit:
        """Apply a transformation to both parts. It must not combine rows with different keys."""
        return replace(
            self,
            light=transform(self.light),
            heavy=None if self.heavy is None else transform(self.heavy),
        )

    @property
    def rows(self) -> DataFrame:
        """The union of both parts."""
        return self.light if self.heavy is None else self.light.unionByName(self.heavy)


def partition_by_keys(df: DataFrame, keys: Sequence[str]) -> SkewSplit:
    """Repartition non-skewed rows by `keys`, and leave skewed rows in their existing partitions.

    For non-skewed rows, all downstream aggregations and windows whose keys include `keys` reuse this shuffle.
    For skewed rows, each of those steps pre-aggregates and shuffles on its own finer-grained key.
    """
    split = SkewSplit.of(df, keys)
    return replace(split, light=split.light.repartition(estimate_task_count(df), *keys))
