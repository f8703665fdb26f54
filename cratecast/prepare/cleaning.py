"""Cleaning rules for purchases and products."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from cratecast.functions.weeks import calendar_week
from cratecast.operators.skew import SkewSplit, partition_by_keys
from cratecast.sources.tables import detect_purchase_layout

WeekRule = Callable[[Column], Column]


def filter_valid_sales(purchases: DataFrame) -> DataFrame:
    """Keep rows with no nulls and a positive quantity, which excludes cancellations."""
    sales = purchases.filter(col("items") > 0)
    for name in purchases.columns:
        sales = sales.filter(col(name).isNotNull())
    return sales


def to_purchase_lines(sales: DataFrame, week_fn: WeekRule = calendar_week) -> DataFrame:
    """Truncate the quantities of deduplicated sales to integers, and add a `week` column to dated sales."""
    lines = sales.withColumn("items", col("items").cast("long"))
    if detect_purchase_layout(sales.columns) == "undated":
        return lines
    return lines.withColumn("week", week_fn(col("purchase_date")))


def clean_lines(purchases: DataFrame, week_fn: WeekRule = calendar_week) -> DataFrame:
    """Return the valid, deduplicated sales of either layout, with integer `items` and a `week`.

    Deduplication runs before truncation, so rows that differ only in the fractional quantity are all kept.
    """
    return to_purchase_lines(filter_valid_sales(purchases).distinct(), week_fn)


def clean_and_partition_lines(
    purchases: DataFrame, keys: Sequence[str], week_fn: WeekRule = calendar_week
) -> SkewSplit:
    """Partition by `keys` and apply `clean_lines`, so deduplication and later work by `keys` share one shuffle."""
    return partition_by_keys(purchases, keys).map(lambda df: clean_lines(df, week_fn))


def with_purchase_date(lines: DataFrame) -> DataFrame:
    """Add a null `purchase_date` to undated lines, so downstream steps can treat both layouts the same way."""
    if detect_purchase_layout(lines.columns) == "dated":
        return lines
    return lines.withColumn("purchase_date", lit(None).cast("timestamp_ntz"))


def to_common_layout(lines: DataFrame) -> DataFrame:
    """Project cleaned lines of either layout onto a common schema, tagged with their source `layout`."""
    return with_purchase_date(lines).select(
        lit(detect_purchase_layout(lines.columns)).alias("layout"),
        "customer_id",
        "product_id",
        col("order_id").cast("string"),
        "purchase_date",
        "week",
        "items",
    )


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the rows that occur more than once, with their occurrence count in `copies`."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Drop product rows that contain nulls and deduplicate the rest."""
    return products.dropna().distinct()
