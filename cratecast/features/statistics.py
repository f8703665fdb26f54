"""Customer and product activity statistics. When used as features, they are computed from training weeks only."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    when,
)

from cratecast.functions.weeks import SECONDS_PER_DAY, seconds_between
from cratecast.operators.dimensions import Dimensions
from cratecast.session import run_in_parallel
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import write_table

STATISTIC_COLUMNS = [
    "total_transactions",
    "avg_products_per_week",
    "avg_items_per_week",
    "avg_time_between_sales",
]
STATISTIC_FILES = ("customers.parquet", "products.parquet")


def customer_activity(lines: DataFrame) -> DataFrame:
    """Compute each customer's total line count and average items and lines per active week."""
    weekly_totals = lines.groupBy("customer_id", "week").agg(
        count("*").alias("lines"), F.sum("items").alias("items")
    )
    return weekly_totals.groupBy("customer_id").agg(
        F.sum("lines").alias("total_transactions"),
        (F.sum("items") / count("*")).alias("avg_items_per_week"),
        (F.sum("lines") / count("*")).alias("avg_products_per_week"),
    )


def mean_gap_days(timestamp: Column) -> Column:
    """Aggregate to the mean gap between consecutive timestamps, in whole days; null for fewer than two timestamps.

    The gaps sum to max minus min, so no sort is needed.
    """
    span_seconds = seconds_between(F.min(timestamp), F.max(timestamp)).cast("long")
    num_gaps = count(timestamp) - 1
    return when(
        num_gaps > 0, call_function("div", span_seconds, num_gaps * SECONDS_PER_DAY)
    )


def mean_gap_days_from_weeks(week: Column) -> Column:
    """Aggregate to the mean gap in days using only week numbers; a single sale defaults to one week."""
    span_weeks = F.max(week).cast("long") - F.min(week)
    return 7 * coalesce(try_divide(span_weeks, count(week) - 1), lit(1.0))


def compute_repurchase_periods(
    lines: DataFrame, counted: Column | None = None
) -> DataFrame:
    """Compute `n_lines` and `avg_time_between_sales` per product over dated lines, optionally filtered by `counted`."""
    timestamp = (
        col("purchase_date") if counted is None else when(counted, col("purchase_date"))
    )
    return lines.groupBy("product_id").agg(
        count(timestamp).alias("n_lines"),
        mean_gap_days(timestamp).alias("avg_time_between_sales"),
    )


def compute_undated_repurchase_periods(lines: DataFrame) -> DataFrame:
    """Like `compute_repurchase_periods`, for lines that have a week but no date."""
    return lines.groupBy("product_id").agg(
        count("*").alias("n_lines"),
        mean_gap_days_from_weeks(col("week")).alias("avg_time_between_sales"),
    )


def compute_training_statistics(train_lines: DataFrame) -> Dimensions:
    """Compute and materialize customer and product statistics. Products with no dated sales fall back to weeks."""
    timestamp = col("purchase_date")
    repurchase_period = when(count(timestamp) > 0, mean_gap_days(timestamp)).otherwise(
        mean_gap_days_from_weeks(col("week"))
    )
    product_stats = train_lines.groupBy("product_id").agg(
        repurchase_period.alias("avg_time_between_sales")
    )
    write_tasks = [
        partial(materialize, table)
        for table in (customer_activity(train_lines), product_stats)
    ]
    return Dimensions.of(*run_in_parallel(train_lines.sparkSession, *write_tasks))


def save_statistics(statistics: Dimensions, folder: str) -> None:
    """Write the tables returned by `compute_training_statistics`."""
    for table, name in zip(statistics.tables, STATISTIC_FILES, strict=True):
        write_table(table, f"{folder}/{name}")


def load_statistics(spark: SparkSession, folder: str) -> Dimensions:
    """Read the tables written by `save_statistics`."""
    return Dimensions.of(
        *(spark.read.parquet(f"{folder}/{name}") for name in STATISTIC_FILES)
    )
