"""Purchase activity reports: dataset overview, counts per calendar period and activity distributions."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    dense_rank,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    lead,
    lit,
    map_from_arrays,
    months_between,
    next_day,
    sequence,
    when,
    xxhash64,
)

from cratecast.features.statistics import customer_activity, compute_repurchase_periods
from cratecast.functions.numeric import coalesce_zero, safe_divide
from cratecast.functions.weeks import calendar_week, iso_year_week
from cratecast.operators.distributions import summarize_numeric, value_counts
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import create_name_table, create_small_table

GRAINS = ("day", "week", "month")
CUSTOMER_SERIES = ["lines_per_customer", "avg_items_per_week", "avg_products_per_week"]
PRODUCT_SERIES = ["avg_time_between_sales"]
ALL_WEEKS = 0

# 2^14 HyperLogLog registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def build_overview(
    lines: DataFrame, outlets: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a one-row summary: exact counts of lines, orders, active and listed IDs, date range and density."""

    def count_distinct_ids(df: DataFrame, key: str) -> Column:
        return df.select(key).distinct().agg(count(key)).scalar()

    pair_stats = lines.groupBy(*PAIR).agg(
        count("*").alias("lines"),
        F.min("purchase_date").alias("first"),
        F.max("purchase_date").alias("last"),
    )
    totals = pair_stats.agg(
        coalesce_zero(F.sum("lines")).alias("n_lines"),
        count_distinct("customer_id").alias("buying_customers"),
        count_distinct("product_id").alias("sold_products"),
        count("*").alias("bought_pairs"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
    )
    grid_size = col("listed_customers").cast("double") * col("listed_products")
    return totals.select(
        "n_lines",
        count_distinct_ids(lines, "order_id").alias("n_orders"),
        *totals.columns[1:],
        count_distinct_ids(outlets, "customer_id").alias("listed_customers"),
        count_distinct_ids(products, "product_id").alias("listed_products"),
    ).withColumn("density", safe_divide("n_lines", grid_size))


def count_lines_per_period(lines: DataFrame) -> DataFrame:
    """Count lines per day, week (ending on Monday) and month. Gaps between weeks and months are zero-filled."""
    day = col("day")
    grain = col("grain")
    period_end = col("period_end")
    daily = lines.groupBy(col("purchase_date").cast("date").alias("day")).count()
    period_ends = (day, next_day(date_sub(day, 1), "Mon"), last_day(day))
    periods = explode(map_from_arrays(lit(list(GRAINS)), array(*period_ends))).alias(
        "grain", "period_end"
    )
    counts = (
        daily.select(periods, "count")
        .groupBy("grain", "period_end")
        .agg(F.sum("count").alias("n_lines"))
    )

    # Fill gaps by exploding each period into itself and the empty periods before the next non-empty one.
    next_end = lead(period_end).over(Window.partitionBy("grain").orderBy(period_end))
    periods_to_next = when(grain == "week", datediff(next_end, period_end) / 7).when(
        grain == "month", months_between(next_end, period_end)
    )
    exploded = counts.withColumn(
        "span", coalesce(periods_to_next.cast("int"), lit(1))
    ).withColumn("step", explode(sequence(lit(0), col("span") - 1)))
    offset = col("step")
    shifted_end = when(
        grain == "month", last_day(add_months(period_end, offset))
    ).otherwise(date_add(period_end, 7 * offset))
    n_lines = when(offset == 0, col("n_lines")).otherwise(0)
    return exploded.select(
        "grain", shifted_end.alias("period_end"), n_lines.alias("n_lines")
    )


def summarize_activity(lines: DataFrame) -> DataFrame:
    """Compute exact summary statistics for lines per period, customer volumes and product repurchase periods."""
    per_period = count_lines_per_period(lines).select(
        concat(lit("lines_per_"), "grain").alias("feature"),
        col("n_lines").cast("double").alias("number"),
        lit(None).cast("string").alias("text"),
        lit(1).alias("n"),
    )
    customers = customer_activity(lines).withColumnRenamed(
        "total_transactions", "lines_per_customer"
    )
    products = compute_repurchase_periods(lines)
    counts = [
        per_period,
        value_counts(customers, CUSTOMER_SERIES),
        value_counts(products, PRODUCT_SERIES),
    ]
    series = [
        *(f"lines_per_{grain}" for grain in GRAINS),
        *CUSTOMER_SERIES,
        *PRODUCT_SERIES,
    ]
    summaries = summarize_numeric(materialize(reduce(DataFrame.unionByName, counts)))
    all_series = create_name_table(lines.sparkSession, "feature", series).join(
        summaries, "feature", "left"
    )
    return all_series.fillna(0, ["n"]).withColumnRenamed("feature", "series")


def build_week_keys(purchases: DataFrame) -> DataFrame:
    """Map each purchase day to its calendar week, its ISO year-week and the dense rank of that year-week."""
    purchase_date = col("purchase_date")
    days = (
        purchases.filter(purchase_date.isNotNull())
        .groupBy(
            purchase_date.cast("date").alias("purchase_day"),
            calendar_week(purchase_date).alias("week"),
        )
        .agg(count("*").alias("n_rows"))
        .withColumn("year_week", iso_year_week(col("purchase_day")))
    )
    # An unpartitioned window is safe here: the table has at most two rows per calendar day.
    week_index = dense_rank().over(Window.orderBy("year_week"))
    return days.select(
        "purchase_day", "week", "year_week", week_index.alias("week_index"), "n_rows"
    )


def estimate_weekly_reach(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders, customers, products and pairs per week. Week 0 is the total."""
    sketch_inputs: dict[str, Column] = {
        "n_orders": col("order_id"),
        "customers": col("customer_id"),
        "products": col("product_id"),
        "pairs": xxhash64(*PAIR),
    }
    weekly = lines.groupBy("week").agg(
        count("*").alias("n_lines"),
        *(
            hll_sketch_agg(value, SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    # The placeholder ensures that the total row exists even when the input is empty.
    placeholder = create_small_table(
        lines.sparkSession,
        [{"week": ALL_WEEKS, "n_lines": 0}],
        "week int, n_lines bigint",
    )
    return (
        weekly.withColumn("week", explode(array("week", lit(ALL_WEEKS))))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("week")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            *(
                hll_sketch_estimate(hll_union_agg(name, True)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
