"""Exploratory analysis: data quality, volume, activity and profiles."""

from pyspark.sql import DataFrame, SparkSession

from cratecast.features import statistics
from cratecast.features.matrix import ProcessedData
from cratecast.plans.preparation import clean_purchases
from cratecast.prepare.cleaning import clean_lines, clean_and_partition_lines
from cratecast.reports import activity, profiles, quality
from cratecast.sources.tables import read_inputs, read_table, read_tables


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw purchases, outlets and products."""
    table_names = ("purchases", "outlets", "products")
    return quality.profile_tables(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def processed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the processed dataset to check the effects of panel expansion and joins."""
    return quality.profile_processed(ProcessedData.of(*read_inputs(spark, data_dir)))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen quantities, payments and coordinates for outliers using approximate quartiles."""
    purchases, outlets = read_tables(spark, data_dir, "purchases", "outlets")
    return quality.screen_outliers(
        [purchases.select("items", "payment"), outlets.select("x", "y")]
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset in one row: line and order counts, active and listed IDs, date range and density."""
    return activity.build_overview(
        clean_purchases(spark, data_dir),
        *read_tables(spark, data_dir, "outlets", "products")
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers, products and pairs per week, with overall counts as week 0."""
    return activity.estimate_weekly_reach(clean_purchases(spark, data_dir))


def calendar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned purchase lines per day, week and month."""
    return activity.count_lines_per_period(clean_purchases(spark, data_dir))


def activity_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of activity across days, weeks, months, customers and products."""
    return activity.summarize_activity(clean_purchases(spark, data_dir))


def attribute_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank outlet and product attribute values by frequency."""
    return profiles.compute_attribute_shares(
        *read_tables(spark, data_dir, "outlets", "products")
    )


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each customer's purchase volume, its dispersion, product variety and active weeks."""
    return profiles.build_customer_profiles(read_table(spark, data_dir, "purchases"))


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each product's sales volume, typical quantity, buyer count and active weeks."""
    return profiles.build_product_profiles(read_table(spark, data_dir, "purchases"))


def customer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's line count, and items and lines per active week, over the full history."""
    lines = clean_and_partition_lines(
        read_table(spark, data_dir, "purchases"), ["customer_id"]
    )
    return lines.map(statistics.customer_activity).rows


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by line count and the top ten by items per week."""
    return profiles.top_customers_by_activity(customer_activity(spark, data_dir))


def favourite_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ten most frequently ordered products."""
    return profiles.top_products_per_customer(read_table(spark, data_dir, "purchases"))


def product_repurchase_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by mean time between sales, in descending order."""
    return profiles.rank_products_by_repurchase_period(clean_purchases(spark, data_dir))


def undated_repurchase_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's days between sales from lines that have only a week number."""
    return statistics.compute_undated_repurchase_periods(
        clean_lines(read_table(spark, data_dir, "undated_purchases"))
    )


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sale, compute the seconds since the product's previous sale to any customer."""
    return profiles.compute_purchase_gaps(read_table(spark, data_dir, "purchases"))
