"""Descriptive panel with one row per purchase line, plus one per week in which a purchased pair has no lines.

History features use row-based rather than week-based windows, and the rolling mean includes the current row's
quantity. This is fine for profiling and drift checks. Models train on `cell_panel`, which avoids label leakage.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from cratecast.functions.numeric import mean_non_null, coalesce_zero
from cratecast.functions.weeks import week_array
from cratecast.operators.dimensions import NO_DIMENSIONS, Dimensions
from cratecast.operators.joins import complete_grid
from cratecast.operators.ordering import OrderedGroups
from cratecast.operators.skew import SkewSplit
from cratecast.prepare.cleaning import (
    to_purchase_lines,
    clean_and_partition_lines,
    filter_valid_sales,
)
from cratecast.prepare.holdout import MAX_WEEKS, WeekClassCounts, distinct_weeks
from cratecast.session import run_in_parallel
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import collect_at_most

ROLLING_ROWS = 4
HISTORY_COLUMNS = ["items_last_week", "items_roll4_mean"]

# Sort keys for the lines within a cell (one pair in one week). Columns missing from the schema are skipped.
LINE_COLUMNS = ("purchase_date", "order_id", "items")


def count_panel_rows(purchases: DataFrame) -> list[WeekClassCounts]:
    """Count panel rows per week and label from raw purchases, without building the panel."""
    is_first_week = col("week") == F.min("week").over(Window.partitionBy(*PAIR))
    cells = clean_and_partition_lines(purchases, PAIR).map(
        lambda lines: lines.groupBy(*PAIR, "week")
        .count()
        .withColumn("opens_pair", is_first_week)
    )
    return _collect_week_class_counts(
        cells.rows, lines=F.sum("count"), cells=count("*")
    )


def _collect_week_class_counts(
    df: DataFrame, lines: Column, cells: Column
) -> list[WeekClassCounts]:
    weekly_df = df.groupBy("week").agg(
        lines.alias("lines"),
        cells.alias("cells"),
        count_if("opens_pair").alias("new_pairs"),
    )
    weekly_rows = sorted(collect_at_most(weekly_df, MAX_WEEKS, "weeks"))
    num_pairs = sum(row.new_pairs for row in weekly_rows)
    return [
        WeekClassCounts(row.week, row.lines, num_pairs - row.cells)
        for row in weekly_rows
    ]


@dataclass(frozen=True)
class LinePanel:
    """Sparse representation of the panel over the `weeks` with any purchase, storing only purchase lines.

    Each line carries its `slot` (1-based week index), its row number, and the quantities and row distances
    of the previous four lines. The adjacent no-purchase rows are generated from these columns, so only
    purchase lines are ever sorted, shuffled or joined.
    """

    lines: DataFrame
    weeks: list[int]

    @classmethod
    def of(cls, purchases: DataFrame) -> LinePanel:
        """Build the panel from raw purchases in either supported schema."""
        lines, weeks = run_in_parallel(
            purchases.sparkSession,
            lambda: clean_and_partition_lines(purchases, PAIR),
            lambda: distinct_weeks(to_purchase_lines(filter_valid_sales(purchases))),
        )
        return cls.of_lines(lines, weeks)

    @classmethod
    def of_lines(cls, lines: SkewSplit, weeks: list[int]) -> LinePanel:
        """Build the panel from cleaned lines partitioned by pair. `weeks` may use any numbering scheme."""
        sort_columns = [
            "week",
            *(name for name in LINE_COLUMNS if name in lines.light.columns),
        ]
        # Tie-breakers do not change the result; they allow a long run of tied lines to be split into slices.
        tie_breakers = [
            name for name in lines.light.columns if name not in (*PAIR, *sort_columns)
        ]
        groups = OrderedGroups.of_divided(lines, [*sort_columns, *tie_breakers])

        lags = range(1, ROLLING_ROWS + 1)
        slots = [col("slot"), *(coalesce_zero(f"before_{k}.slot") for k in lags)]
        row_gaps = [
            greatest(current - previous, lit(1))
            for current, previous in pairwise(slots)
        ]
        indexed_lines = (
            groups.with_column(
                "slot", array_position(week_array(weeks), col("week")).cast("int")
            )
            .with_previous("before", struct("slot", "items"), ROLLING_ROWS)
            .with_running_sums(line_row=row_gaps[0])
            .rows.select(
                *(*PAIR, *sort_columns, "slot", "line_row"),
                (slots[1] == 0).alias("opens_pair"),
                (slots[1] < slots[0]).alias("opens_cell"),
                (col("line_row") == col("line_row_total")).alias("closes_pair"),
                *(
                    distance.alias(f"distance_{k}")
                    for k, distance in enumerate(accumulate(row_gaps), 1)
                ),
                *(col(f"before_{k}.items").alias(f"items_{k}") for k in lags),
            )
        )
        return cls(indexed_lines, weeks)

    def stored(self) -> LinePanel:
        """Return a copy with its lines materialized, for jobs that scan the panel several times."""
        return replace(self, lines=materialize(self.lines))

    @cached_property
    def week_sizes(self) -> list[WeekClassCounts]:
        """Panel row counts per week and label."""
        return _collect_week_class_counts(
            self.lines, lines=count("*"), cells=count_if("opens_cell")
        )

    @property
    def pairs(self) -> DataFrame:
        """The distinct purchased customer-product pairs."""
        return self.lines.filter("opens_pair").select(*PAIR)

    def rows(self, dimensions: Dimensions = NO_DIMENSIONS) -> DataFrame:
        """Expand to panel rows: pair key, row_no, week, line columns, history features, dimensions and label.

        `items_last_week` is the previous row's quantity, or 0. `items_roll4_mean` is the mean quantity of
        the purchase lines among the current and previous three rows.
        """
        offset = col("step")
        offsets = sequence(
            1 - col("distance_1"),
            when(col("closes_pair"), self._weeks_left).otherwise(0),
        )
        exploded = dimensions.attach(self.lines).withColumn("step", explode(offsets))
        return exploded.select(
            *PAIR,
            (col("line_row") + offset).alias("row_no"),
            element_at(week_array(self.weeks), col("slot") + offset).alias("week"),
            *(
                when(offset == 0, col(name)).alias(name)
                for name in LINE_COLUMNS
                if name in self.lines.columns
            ),
            coalesce(*_lagged_items(offset, 1, 1), lit(0)).alias("items_last_week"),
            mean_non_null(_lagged_items(offset, 0, ROLLING_ROWS - 1)).alias(
                "items_roll4_mean"
            ),
            *dimensions.columns,
            (offset == 0).cast("int").alias("label"),
        )

    def rows_of_all_pairs(self) -> DataFrame:
        """Return `rows` plus one negative row per week for every customer-product pair with no purchases."""
        customers, products = (self.pairs.select(key).distinct() for key in PAIR)
        grid = complete_grid(
            customers, products, self.pairs.withColumn("bought", lit(True))
        )
        never_bought = grid.filter(col("bought").isNull())
        negatives = never_bought.select(
            *PAIR, posexplode(week_array(self.weeks)).alias("index", "week")
        ).select(
            *PAIR,
            (col("index") + 1).cast("long").alias("row_no"),
            "week",
            lit(0).cast("long").alias("items_last_week"),
            lit(0).alias("label"),
        )
        return self.rows().unionByName(negatives, allowMissingColumns=True)

    def last_features(self) -> DataFrame:
        """Return each pair's last non-null history features and mean lagged quantity over its last four rows.

        All values can be derived from the pair's last purchase line.
        """
        last_offset = self._weeks_left
        last_mean_offset = least(last_offset, lit(ROLLING_ROWS - 1))
        recent_lag_sum = sum(
            map(coalesce_zero, _lagged_items(last_offset, 1, ROLLING_ROWS))
        )
        recent_row_count = least(col("line_row") + last_offset, lit(ROLLING_ROWS))
        return self.lines.filter("closes_pair").select(
            *PAIR,
            *(
                col(name).alias(f"last_{name}")
                for name in self.lines.columns
                if name == "purchase_date"
            ),
            coalesce(*_lagged_items(last_offset, 1, 1), lit(0)).alias(
                "last_items_last_week"
            ),
            mean_non_null(_lagged_items(last_mean_offset, 0, ROLLING_ROWS - 1)).alias(
                "last_items_roll4_mean"
            ),
            (recent_lag_sum / recent_row_count).alias("recent_lag_mean"),
        )

    @property
    def _weeks_left(self) -> Column:
        return len(self.weeks) - col("slot")


def _lagged_items(offset: Column, min_lag: int, max_lag: int) -> list[Column]:
    """Return lagged quantities for the row `offset` rows after a line, null outside `min_lag` to `max_lag`."""
    candidates = [(offset, col("items"))]
    candidates += [
        (offset + col(f"distance_{k}"), col(f"items_{k}"))
        for k in range(1, max_lag + 1)
    ]
    return [when(lag.between(min_lag, max_lag), items) for lag, items in candidates]
