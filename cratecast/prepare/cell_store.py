"""A persisted training panel, refreshed incrementally by upserting only the cells affected by new purchase lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    coalesce,
    col,
    count,
    explode,
    first,
    flatten,
    lit,
    map_keys,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from cratecast.functions.weeks import running_week, week_array
from cratecast.operators.joins import broadcast_if_small
from cratecast.operators.sizes import estimate_task_count
from cratecast.prepare.cell_panel import (
    CELL_KEY,
    CELL_VALUES,
    ROLLING_WEEKS,
    CellPanel,
    cell_values,
    sales_map,
)
from cratecast.prepare.cleaning import to_purchase_lines, filter_valid_sales
from cratecast.prepare.holdout import distinct_weeks
from cratecast.sources.history import PurchaseHistory
from cratecast.sources.increments import IncrementalTable
from cratecast.sources.schemas import PAIR

VALUES_SCHEMA = (
    "items bigint, items_last_week bigint, items_roll4_mean double, label int"
)


class CellStore:
    """The cells of `CellPanel` as an upserted table, partitioned by week.

    Each row stores its previous values in `replaced`, so changes can be listed without a full table scan.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        schema = StructType.fromDDL(
            f"customer_id bigint, product_id bigint, week int, {VALUES_SCHEMA}, replaced struct<{VALUES_SCHEMA}>"
        )
        self.table = IncrementalTable(
            spark, f"{root}/cells", schema, "week", keys=CELL_KEY
        )

    def rows(self) -> DataFrame:
        """Return the latest version of each cell."""
        return self.table.current().drop("replaced")

    def refresh(self, history: PurchaseHistory) -> None:
        """Apply the lines added to the history since the last refresh. This operation is idempotent."""
        processed_version = self.table.source_version
        latest_version = history.version
        if latest_version == processed_version:
            return
        lines = to_purchase_lines(
            filter_valid_sales(history.added(after=processed_version)), running_week
        )
        if processed_version:
            cells = self.changed_cells(lines)
        else:
            cells = CellPanel.of(lines).rows().withColumn("replaced", lit(None))
        self.table.append(cells, source_version=latest_version)

    def changes(self, after: int) -> DataFrame:
        """Return the current cells that differ from table version `after`, marked 'inserted' or 'updated'."""
        versions = self.table.added(after)
        version_window = Window.partitionBy(*CELL_KEY).orderBy("version")
        current = self.table.latest(
            versions.withColumn("replaced", first("replaced").over(version_window))
        )
        change_type = when(col("replaced").isNull(), "inserted").otherwise("updated")
        is_changed = ~struct(*CELL_VALUES).eqNullSafe(col("replaced"))
        return current.filter(is_changed).select(
            *CELL_KEY, *CELL_VALUES, change_type.alias("change")
        )

    def changed_cells(self, lines: DataFrame) -> DataFrame:
        """Compute the cells to upsert for new cleaned lines, reading only the week partitions needed."""
        stored = self.table.stored()
        existing_weeks = sorted(map(int, self.table.partitions()))
        incoming_weeks = distinct_weeks(lines)
        unseen_weeks = sorted(set(incoming_weeks) - set(existing_weeks))
        all_weeks = week_array(existing_weeks + unseen_weeks)
        new_weeks = week_array(unseen_weeks)

        added_totals = lines.groupBy(*CELL_KEY).agg(F.sum("items").alias("added"))
        # Totals only increase, so a cell's current total is the maximum across its stored versions.
        cell_aggs = [
            F.max("held").alias("held"),
            F.sum("added").alias("added"),
            count("version").alias("versions"),
        ]
        weekly_maps = [
            sales_map(name).alias(f"{name}_by_week")
            for name in ("held", "added", "items")
        ]
        pairs = (
            _select_cells_for_refresh(stored, lines, existing_weeks, incoming_weeks)
            .unionByName(added_totals, allowMissingColumns=True)
            .repartition(estimate_task_count(stored), *PAIR)
            .groupBy(*CELL_KEY)
            .agg(*cell_aggs)
            .withColumn("items", coalesce(col("held") + col("added"), "held", "added"))
            .groupBy(*PAIR)
            .agg(*weekly_maps, (F.sum("versions") == 0).alias("is_new_pair"))
        )

        old_sales = col("held_by_week")
        week = col("week")
        is_new_pair = col("is_new_pair")
        window_weeks = flatten(
            transform(
                map_keys("added_by_week"), lambda w: sequence(w, w + ROLLING_WEEKS)
            )
        )
        affected_weeks = array_union(
            new_weeks, F.filter(window_weeks, lambda w: array_contains(all_weeks, w))
        )
        old_values = struct(
            *(value.alias(name) for name, value in cell_values(old_sales, week).items())
        )
        return (
            pairs.withColumn(
                "week", explode(when(is_new_pair, all_weeks).otherwise(affected_weeks))
            )
            .withColumns(cell_values(col("items_by_week"), week))
            .withColumn(
                "replaced",
                when(~is_new_pair & ~array_contains(new_weeks, week), old_values),
            )
        )


def _select_cells_for_refresh(
    stored: DataFrame,
    lines: DataFrame,
    existing_weeks: list[int],
    incoming_weeks: list[int],
) -> DataFrame:
    """Select the stored cells needed for a refresh. The result may contain duplicates.

    Includes one full week, to enumerate all known pairs; purchases within `ROLLING_WEEKS` of each new week; and
    purchases within `ROLLING_WEEKS` of each week with late-arriving lines, for the few pairs that have such lines.
    """
    week = col("week")
    late_weeks = set(incoming_weeks) & set(existing_weeks)

    def is_purchase_near(weeks: set[int]) -> Column:
        nearby_weeks = [
            w
            for w in existing_weeks
            if any(abs(w - target) <= ROLLING_WEEKS for target in weeks)
        ]
        return (col("label") == 1) & week.isin(nearby_weeks)

    base_cells = stored.filter(
        week.isin(existing_weeks[-1:])
        | is_purchase_near(set(incoming_weeks) - late_weeks)
    )
    late_pairs = broadcast_if_small(
        lines.filter(week.isin(sorted(late_weeks))).select(*PAIR).distinct()
    )
    cells = base_cells.unionByName(
        stored.filter(is_purchase_near(late_weeks)).join(late_pairs, PAIR, "left_semi")
    )
    return cells.select(*CELL_KEY, col("items").alias("held"), "version")
