"""Per-batch drift detection, computed for all batches in one pass."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    lead,
    lit,
    map_from_arrays,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from cratecast.functions.numeric import coalesce_zero
from cratecast.functions.weeks import running_week, week_array
from cratecast.monitoring.drift import RECENT_WEEKS
from cratecast.operators.dimensions import Dimensions
from cratecast.operators.distributions import unpivot_values
from cratecast.operators.sizes import estimate_task_count
from cratecast.operators.two_sample import distances_to_baseline, kolmogorov_smirnov
from cratecast.prepare.cell_panel import CELL_KEY, cell_values
from cratecast.prepare.cleaning import to_purchase_lines, filter_valid_sales
from cratecast.prepare.holdout import MAX_WEEKS
from cratecast.prepare.line_panel import HISTORY_COLUMNS
from cratecast.sources.landing import batch_dates
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import collect_at_most, create_small_table

MONITORED_OUTLET_FEATURES = ["x", "y", "num_deliver_per_week"]
MONITORED_FEATURES = ["items", *MONITORED_OUTLET_FEATURES, "size"]


def detect_batch_drift(
    purchases: DataFrame, batches: DataFrame, outlets: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare each batch with the historical baseline on quantity, location, delivery frequency and pack size.

    Sales are pre-aggregated by customer, product and quantity before any join or ranking, which makes
    the exact statistic as cheap as an approximate sketch.
    """
    dates = batch_dates(batches)
    dimensions = Dimensions.of(
        outlets.select("customer_id", *MONITORED_OUTLET_FEATURES).distinct(),
        products.select("product_id", "size").distinct(),
    )
    sales = _tag_sales_with_delivery(purchases, batches, dates).distinct()
    counts = dimensions.value_counts(sales, MONITORED_FEATURES, by=["delivery"])
    is_baseline = col("delivery") == 0
    baseline_sizes = (
        counts.filter(is_baseline & isnotnull("number"))
        .groupBy("feature")
        .agg(F.sum("n").alias("n_baseline"))
    )
    distances = distances_to_baseline(
        counts, ["feature"], "delivery", is_baseline
    ).withColumnRenamed("delivery", "run")
    return (
        _build_run_feature_grid(counts.sparkSession, dates, MONITORED_FEATURES)
        .join(baseline_sizes, "feature", "left")
        .join(distances, ["run", "feature"], "left")
        .fillna(0, ["n_baseline", "n_recent"])
        .select("batch_date", "feature", "n_baseline", "n_recent", "statistic")
    )


def detect_drift_between_runs(purchases: DataFrame, batches: DataFrame) -> DataFrame:
    """Compare each run's last two weeks of panel rows with the full panel as it was before that run's batch.

    The panel is not rebuilt per run. A customer-product pair's rows are computed once for each delivery that
    changes the pair, and their counts are reused for every run until the next such delivery.
    """
    dates = batch_dates(batches)
    sales = _tag_sales_with_delivery(purchases, batches, dates)
    deduplicated_sales = sales.groupBy(*purchases.columns).agg(
        F.min("delivery").alias("delivery")
    )
    increments = (
        to_purchase_lines(deduplicated_sales, running_week)
        .groupBy(*CELL_KEY, "delivery")
        .agg(F.sum("items").alias("items"))
    )
    increments = materialize(increments)
    first_delivery_by_week = dict(
        collect_at_most(
            increments.groupBy("week").agg(F.min("delivery")), MAX_WEEKS, "weeks"
        )
    )
    latest_weeks = [
        max(
            (
                week
                for week, first_delivery in first_delivery_by_week.items()
                if first_delivery <= run
            ),
            default=0,
        )
        for run in range(len(dates) + 2)
    ]

    week, run, since, until = map(col, ("week", "run", "since", "until"))
    counts = (
        _build_pair_state_history(increments, last_delivery=len(dates))
        .withColumn("week", explode(week_array(first_delivery_by_week)))
        .withColumns(cell_values(col("sales"), week))
        .groupBy("since", "until", "week", *HISTORY_COLUMNS)
        .agg(count("*").alias("n"))
    )
    first_delivery = map_from_arrays(
        week_array(first_delivery_by_week), week_array(first_delivery_by_week.values())
    )[week]
    valid_from = greatest(since, first_delivery)
    in_baseline = valid_from < run
    is_recent = run.between(valid_from, until) & (
        week > week_array(latest_weeks)[run] - RECENT_WEEKS
    )
    counts_per_run = unpivot_values(
        counts, HISTORY_COLUMNS, ["since", "until", "week", "n"]
    ).withColumn("run", explode(sequence(since, until + 1)))
    return _run_drift_tests(
        counts_per_run, in_baseline, is_recent, dates, HISTORY_COLUMNS
    )


def _tag_sales_with_delivery(
    purchases: DataFrame, batches: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return all valid sales with a `delivery` index: 0 for historical data, then 1, 2, ... for batches by date."""
    delivery_index = array_position(
        lit(list(dates)).cast("array<date>"), col("batch_date")
    ).cast("int")
    batch_sales = batches.select(*purchases.columns, delivery_index.alias("delivery"))
    return filter_valid_sales(
        purchases.withColumn("delivery", lit(0)).unionByName(batch_sales)
    )


def _build_pair_state_history(increments: DataFrame, last_delivery: int) -> DataFrame:
    """Return each version of a pair's `sales` map with its inclusive range of deliveries, `since` to `until`."""
    cell_window = Window.partitionBy(*CELL_KEY).orderBy("delivery")
    running_totals = increments.repartition(
        estimate_task_count(increments), *PAIR
    ).select(
        *PAIR,
        col("delivery").alias("since"),
        (lead("delivery", default=last_delivery + 1).over(cell_window) - 1).alias(
            "until"
        ),
        struct("week", F.sum("items").over(cell_window)).alias("sale"),
    )
    pair_totals = running_totals.groupBy(*PAIR).agg(
        collect_list(struct("since", "until", "sale")).alias("totals")
    )
    version_starts = pair_totals.select(
        "totals", sort_array(array_distinct("totals.since")).alias("starts")
    )
    effective_totals = F.filter(
        "totals", lambda total: col("since").between(total["since"], total["until"])
    )
    return version_starts.select(
        "*", posexplode("starts").alias("index", "since")
    ).select(
        "since",
        coalesce(get("starts", col("index") + 1) - 1, lit(last_delivery)).alias(
            "until"
        ),
        map_from_entries(effective_totals["sale"]).alias("sales"),
    )


def _build_run_feature_grid(
    spark: SparkSession, dates: Sequence[date], features: Sequence[str]
) -> DataFrame:
    """Return one row per `run` (numbered from 1) and `feature`, with the run's `batch_date`."""
    runs = (
        {"run": run, "batch_date": batch_date}
        for run, batch_date in enumerate(dates, 1)
    )
    return create_small_table(spark, runs, "run int, batch_date date").withColumn(
        "feature", explode(lit(list(features)))
    )


def _run_drift_tests(
    counts: DataFrame,
    in_baseline: Column,
    is_recent: Column,
    dates: Sequence[date],
    features: Sequence[str],
) -> DataFrame:
    """Run a Kolmogorov-Smirnov test on the value counts (`n`) per `run` and feature, including those with no data."""
    sample_counts = (
        counts.filter(col("run").between(1, len(dates)))
        .groupBy("run", "feature", "number")
        .agg(
            coalesce_zero(F.sum(when(in_baseline, col("n")))).alias("baseline"),
            coalesce_zero(F.sum(when(is_recent, col("n")))).alias("recent"),
        )
    )
    ks_results = kolmogorov_smirnov(materialize(sample_counts), ["run", "feature"])
    return (
        _build_run_feature_grid(counts.sparkSession, dates, features)
        .join(ks_results, ["run", "feature"], "left")
        .fillna(0, ["n_baseline", "n_recent"])
        .select("batch_date", "feature", "n_baseline", "n_recent", "statistic", "drift")
    )
