"""The training panel: one row per pair and week, with features taken from earlier weeks only.

A pair's whole history is one map `sales` from week to items, whose size the calendar bounds however many
lines the pair has. Rows for any weeks, past or coming, are read off that map without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from cratecast.functions.numeric import count_non_null, mean_non_null, coalesce_zero
from cratecast.functions.weeks import running_week, week_array
from cratecast.operators.dimensions import NO_DIMENSIONS, Dimensions
from cratecast.operators.joins import complete_grid
from cratecast.operators.skew import SkewSplit, partition_by_keys
from cratecast.prepare.cleaning import clean_and_partition_lines
from cratecast.prepare.holdout import MAX_WEEKS, Holdout, TemporalSplit, WeekClassCounts
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import collect_at_most

ROLLING_WEEKS = 4
CELL_KEY = [*PAIR, "week"]
CELL_VALUES = ["items", "items_last_week", "items_roll4_mean", "label"]
PURCHASE_PATTERN_COLUMNS = [
    "recent_weeks_bought",
    "weeks_since_purchase",
    "purchase_rate",
]


def sales_map(items: str = "items") -> Column:
    """An aggregate that folds a pair's weekly totals into a map, leaving out null totals."""
    return map_from_entries(
        collect_list(when(col(items).isNotNull(), struct("week", items)))
    )


def build_pair_histories(lines: SkewSplit) -> DataFrame:
    """Each pair's `sales`, from lines that are colocated by pair."""

    def condensed(rows: DataFrame) -> DataFrame:
        totals = rows.groupBy(*CELL_KEY).agg(F.sum("items").alias("items"))
        return totals.groupBy(*PAIR).agg(sales_map().alias("sales"))

    return lines.map(condensed).rows


def _recent_items(sales: Column, week: Column) -> list[Column]:
    return [try_element_at(sales, week - back) for back in range(1, ROLLING_WEEKS + 1)]


def cell_values(sales: Column, week: Column) -> dict[str, Column]:
    """A cell's quantity, last week's quantity, the mean over bought weeks among the last four, and label."""
    items = try_element_at(sales, week)
    recent = _recent_items(sales, week)
    return {
        "items": items,
        "items_last_week": coalesce_zero(recent[0]),
        "items_roll4_mean": mean_non_null(recent),
        "label": items.isNotNull().cast("int"),
    }


def _purchase_pattern_values(
    sales: Column, week: Column, first_week: int
) -> dict[str, Column]:
    """How regularly and how lately a pair was bought before a week."""
    # Sorted in among the bought weeks, the week's place tells how many came before it.
    timeline = sort_array(array_append(map_keys(sales), week))
    earlier = array_position(timeline, week).cast("int") - 1
    return {
        "recent_weeks_bought": count_non_null(_recent_items(sales, week)),
        "weeks_since_purchase": week - get(timeline, earlier - 1),
        "purchase_rate": try_divide(coalesce_zero(earlier), week - first_week),
    }


@dataclass(frozen=True)
class CellPanel:
    """The cells of the bought pairs, or with `all_pairs` of every customer with every product."""

    histories: DataFrame
    all_pairs: bool = False

    @classmethod
    def of(cls, lines: DataFrame, all_pairs: bool = False) -> CellPanel:
        """Condense clean lines into stored pair histories."""
        return cls(
            materialize(build_pair_histories(partition_by_keys(lines, PAIR))), all_pairs
        )

    @classmethod
    def of_purchases(cls, purchases: DataFrame) -> CellPanel:
        """The panel of raw purchases, cleaned in the same shuffle that condenses them."""
        return cls(
            materialize(
                build_pair_histories(
                    clean_and_partition_lines(purchases, PAIR, running_week)
                )
            )
        )

    @cached_property
    def _buyers_per_week(self) -> dict[int, int]:
        counts = (
            self.histories.select(explode(map_keys("sales")).alias("week"))
            .groupBy("week")
            .count()
        )
        return dict(sorted(collect_at_most(counts, MAX_WEEKS, "weeks")))

    @property
    def weeks(self) -> list[int]:
        """The weeks that have a line, ascending."""
        return list(self._buyers_per_week)

    @property
    def coming_week(self) -> int:
        """The week to forecast: the one after the latest purchase."""
        return max(self.weeks, default=0) + 1

    @cached_property
    def week_sizes(self) -> list[WeekClassCounts]:
        """The panel's rows per week and label, counted without building it."""
        grid_size = count_distinct("customer_id") * count_distinct("product_id")
        pairs = self.histories.agg(grid_size if self.all_pairs else count("*")).first()[
            0
        ]
        return [
            WeekClassCounts(week, bought, pairs - bought)
            for week, bought in self._buyers_per_week.items()
        ]

    def rows(
        self, dimensions: Dimensions = NO_DIMENSIONS, weeks: Sequence[int] | None = None
    ) -> DataFrame:
        """The cells of some `weeks`, by default all, with their values, buying rhythm and dimensions."""
        return self._cells(
            self._pairs(dimensions, self.all_pairs),
            self.weeks if weeks is None else weeks,
        )

    def sets(
        self, split: TemporalSplit, dimensions: Dimensions = NO_DIMENSIONS
    ) -> Holdout:
        """The cells of the training, validation and test weeks. None of them expands another's weeks."""
        pairs = self._pairs(dimensions, self.all_pairs)
        return Holdout(*(self._cells(pairs, weeks) for weeks in split.weeks))

    def candidates(self, dimensions: Dimensions = NO_DIMENSIONS) -> DataFrame:
        """Every customer with every product for the coming week, with features defined as in training."""
        return self._cells(
            self._pairs(dimensions, all_pairs=True), [self.coming_week]
        ).drop("items", "label")

    def _pairs(self, dimensions: Dimensions, all_pairs: bool) -> DataFrame:
        if all_pairs:
            customers, products = (
                dimensions.attach(self.histories.select(key).distinct()) for key in PAIR
            )
            pairs = complete_grid(customers, products, self.histories)
        else:
            pairs = dimensions.attach(self.histories)
        return pairs.select(*PAIR, "sales", *dimensions.columns)

    def _cells(self, pairs: DataFrame, weeks: Sequence[int]) -> DataFrame:
        described = [name for name in pairs.columns if name not in (*PAIR, "sales")]
        # A single week needs no loop, and what follows from it is then worked out once rather than for every pair.
        week = (
            lit(weeks[0]).cast("int") if len(weeks) == 1 else explode(week_array(weeks))
        )
        return pairs.withColumn("week", week).select(
            *CELL_KEY, *self._values, *described
        )

    @cached_property
    def _values(self) -> list[Column]:
        sales, week = col("sales"), col("week")
        values = cell_values(sales, week) | _purchase_pattern_values(
            sales, week, min(self.weeks, default=0)
        )
        return [value.alias(name) for name, value in values.items()]
