"""Skew-resistant row numbers, running sums and lags within groups of any size.

A Spark window sorts each group in a single task. Here, skewed groups are first range-partitioned by their sort
order into slices. Windows run per slice, and a summary table with one row per slice carries sums and trailing
values across slice boundaries. All other groups use a regular window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    get,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
)

from cratecast.functions.draws import uniform_draw
from cratecast.functions.numeric import coalesce_zero
from cratecast.operators.skew import SkewSplit
from cratecast.session import heavy_group_rows, task_count
from cratecast.sources.scratch import materialize

SLICE_COLUMN = "_slice"
SLICES_PER_TASK = 4


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1.

    For k below 1,000, Spark applies the limit within each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(col(output_column) <= k)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and ordered ascending by `order`. With no keys, all rows form one group."""

    keys: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Prepare a DataFrame for window calculations, range-partitioning any skewed groups into slices."""
        # Deriving the sampling value from the row lets Spark push the sample below an upstream deduplication.
        return cls.of_divided(
            SkewSplit.of(df, keys, uniform_draw("slicing", *keys, *order_by)), order_by
        )

    @classmethod
    def of_divided(cls, split: SkewSplit, order_by: Sequence[str]) -> OrderedGroups:
        """Like `of`, but for rows that are already split into skewed and non-skewed groups."""
        if split.heavy is None:
            return cls(split.keys, order_by, split.light)
        spark = split.heavy.sparkSession
        num_tasks = min(
            task_count(spark), math.ceil(split.heavy_rows / heavy_group_rows(spark))
        )
        partitioned = split.heavy.repartitionByRange(
            SLICES_PER_TASK * num_tasks, *split.keys, *order_by
        )
        # Range bounds come from a sample, so materialize the slices to keep them consistent across reads.
        return cls(
            split.keys,
            order_by,
            split.light,
            materialize(partitioned.withColumn(SLICE_COLUMN, spark_partition_id())),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added so far."""
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self.sliced.drop(SLICE_COLUMN))
        )

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column that depends only on the current row."""
        return self._with_columns(lambda _: {name: value})

    def with_position(self, name: str) -> OrderedGroups:
        """Add a 1-based row number within each group."""
        numbered = self._with_columns(
            lambda window: {name: F.row_number().over(window).cast("long")}
        )
        if self.sliced is None:
            return numbered
        slice_counts = self.sliced.groupBy(*self.keys, SLICE_COLUMN).count()
        offset = F.sum("count").over(
            self._across_slices.rowsBetween(Window.unboundedPreceding, -1)
        )
        return numbered._carried(
            slice_counts, offset, {name: col(name) + coalesce_zero("_carry")}
        )

    def with_running_sums(self, **terms: Column) -> OrderedGroups:
        """Add each term's running sum as `<name>` and its group total as `<name>_total`. Terms must not be null."""

        def build_sums(
            values: dict[str, Column], window: WindowSpec, frame_end: int
        ) -> dict[str, Column]:
            running_window = window.rowsBetween(Window.unboundedPreceding, frame_end)
            full_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            running_sums = {
                name: F.sum(value).over(running_window)
                for name, value in values.items()
            }
            return running_sums | {
                f"{name}_total": F.sum(value).over(full_window)
                for name, value in values.items()
            }

        summed = self._with_columns(
            lambda window: build_sums(terms, window, Window.currentRow)
        )
        if self.sliced is None:
            return summed
        slice_sums = self.sliced.groupBy(*self.keys, SLICE_COLUMN).agg(
            *(F.sum(term).alias(name) for name, term in terms.items())
        )
        carry_sums = build_sums(
            {name: col(name) for name in terms}, self._across_slices, -1
        )
        corrections = {
            name: col(name) + coalesce_zero(f"_carry.{name}") for name in terms
        }
        corrections |= {f"{name}_total": col(f"_carry.{name}_total") for name in terms}
        return summed._carried(
            slice_sums,
            struct(*(value.alias(name) for name, value in carry_sums.items())),
            corrections,
        )

    def with_previous(
        self, name: str, value: Column, max_lag: int = 1
    ) -> OrderedGroups:
        """Add lags of `value` as `<name>_1` to `<name>_<max_lag>`, null where the group has no such earlier row.

        The value must not be null, and must be equal for rows that tie in the sort order.
        """
        offsets = {f"{name}_{offset}": offset for offset in range(1, max_lag + 1)}
        lagged = self._with_columns(
            lambda window: {
                lag: F.lag(value, offsets[lag]).over(window) for lag in offsets
            }
        )
        if self.sliced is None:
            return lagged
        descending_order = [desc(column) for column in self.order]
        slice_tails = (
            top_k(
                self.sliced,
                [*self.keys, SLICE_COLUMN],
                descending_order,
                max_lag,
                "_back",
            )
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(
                sort_array(
                    collect_list(struct("_back", value.alias("value"))), False
                ).alias("_tail")
            )
        )
        preceding_tails = collect_list("_tail.value").over(
            self._across_slices.rowsBetween(-max_lag, -1)
        )
        corrections = {
            lag: coalesce(lag, get("_carry", offset - col("_row")))
            for lag, offset in offsets.items()
        }
        numbered = replace(
            lagged,
            sliced=lagged.sliced.withColumn(
                "_row", F.row_number().over(self._in_slice)
            ),
        )
        return numbered._carried(
            slice_tails, reverse(flatten(preceding_tails)), corrections
        )

    @cached_property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    @cached_property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)

    def _with_columns(
        self, build_columns: Callable[[WindowSpec], dict[str, Column]]
    ) -> OrderedGroups:
        """Add columns computed per group for non-skewed groups and per slice for skewed groups."""
        whole = self.whole.withColumns(
            build_columns(Window.partitionBy(*self.keys).orderBy(*self.order))
        )
        sliced = (
            None
            if self.sliced is None
            else self.sliced.withColumns(build_columns(self._in_slice))
        )
        return replace(self, whole=whole, sliced=sliced)

    def _carried(
        self, slice_summary: DataFrame, carry: Column, corrections: dict[str, Column]
    ) -> OrderedGroups:
        """Correct per-slice results using `carry`, which is evaluated on `slice_summary`.

        The summary has at most one row per range partition plus one per skewed group, so it is safe to broadcast.
        """
        slice_key = struct(*self.keys, SLICE_COLUMN)
        carry_df = broadcast(
            slice_summary.select(slice_key.alias("_part"), carry.alias("_carry"))
        )
        joined = self.sliced.withColumn("_part", slice_key).join(
            carry_df, "_part", "left"
        )
        return replace(
            self, sliced=joined.withColumns(corrections).drop("_part", "_carry", "_row")
        )
