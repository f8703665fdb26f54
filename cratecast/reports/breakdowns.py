"""Recommendation performance broken down by customer, category and segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    when,
)

from cratecast.functions.draws import SEED, uniform_draw
from cratecast.functions.numeric import coalesce_zero
from cratecast.operators.dimensions import Dimensions
from cratecast.operators.joins import lookup_join
from cratecast.operators.metrics import is_predicted
from cratecast.operators.ordering import top_k
from cratecast.reports.backtest import BATCH_CUSTOMER_KEY, bought_pairs, with_label

UNKNOWN = "Unknown"


def _precision_aggregates() -> list[Column]:
    recommended, hits = count("*"), F.sum("label")
    return [
        recommended.alias("recommended"),
        hits.alias("hits"),
        (hits / recommended).alias("precision"),
    ]


def _with_purchased_count(customers: DataFrame, batches: DataFrame) -> DataFrame:
    purchased_counts = (
        bought_pairs(batches)
        .groupBy(*BATCH_CUSTOMER_KEY)
        .agg(count("*").alias("bought"))
    )
    return customers.join(purchased_counts, BATCH_CUSTOMER_KEY, "left").fillna(
        {"bought": 0}
    )


def compute_customer_precision(predictions: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute precision and recommended, hit and purchased counts per batch date and customer with predictions."""
    customers = (
        with_label(predictions, batches)
        .groupBy(*BATCH_CUSTOMER_KEY)
        .agg(*_precision_aggregates())
    )
    enriched = _with_purchased_count(customers, batches)
    return enriched.select(
        *BATCH_CUSTOMER_KEY, "recommended", "hits", "bought", "precision"
    )


def bin_customer_precision(customers: DataFrame, bins: int = 20) -> DataFrame:
    """Build a histogram of `compute_customer_precision` output per batch date, from min to max precision.

    Precisions are compared as exact fractions, so rounding never puts a value on a bin edge in the lower bin.
    """
    fraction = struct("precision", "hits", "recommended")
    ranges = customers.groupBy("batch_date").agg(
        F.min(fraction).alias("low"), F.max(fraction).alias("high")
    )
    low, high = col("low"), col("high")
    is_constant = low["precision"] == high["precision"]

    def diff_numerator(value: Column) -> Column:
        """Return the numerator of `value - low`, using the product of their denominators as the denominator."""
        hits = value["hits"].cast("decimal(19)")
        low_hits = low["hits"].cast("decimal(19)")
        return hits * low["recommended"] - low_hits * value["recommended"]

    scaled_offset = diff_numerator(fraction) * high["recommended"]
    scaled_range = diff_numerator(high) * col("recommended")
    bin_index = call_function("div", bins * scaled_offset, scaled_range)
    bin_number = least(
        when(is_constant, bins // 2).otherwise(bin_index) + 1, lit(bins)
    ).cast("int")
    # Safe to broadcast: `ranges` has one row per batch date.
    counts = (
        customers.join(broadcast(ranges), "batch_date")
        .groupBy("batch_date", bin_number.alias("bin"))
        .count()
    )

    margin = when(is_constant, 0.5).otherwise(0.0)
    start = low["precision"] - margin
    end = high["precision"] + margin
    return (
        ranges.withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .join(counts, ["batch_date", "bin"], "left")
        .select(
            "batch_date",
            "bin",
            (start + (end - start) * (col("bin") - 1) / bins).alias("lower_edge"),
            (start + (end - start) * col("bin") / bins).alias("upper_edge"),
            coalesce_zero("count").alias("customers"),
        )
    )


def sample_customers(
    predictions: DataFrame, batches: DataFrame, sample_size: int = 50, seed: int = SEED
) -> DataFrame:
    """Take a reproducible random sample of customers per batch date, with recommended and purchased counts."""
    customers = predictions.groupBy(*BATCH_CUSTOMER_KEY).agg(
        count("*").alias("recommended")
    )
    sort_keys = [
        uniform_draw("customer sample", *BATCH_CUSTOMER_KEY, seed=seed),
        "customer_id",
    ]
    sampled = _with_purchased_count(
        top_k(customers, ["batch_date"], sort_keys, sample_size, "sample_no"), batches
    )
    return sampled.select(
        "batch_date", "sample_no", "customer_id", "recommended", "bought"
    )


def top_categories_by_precision(
    predictions: DataFrame, batches: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` product categories with the highest precision for each batch date."""
    categories = products.select("product_id", "category").dropna().distinct()
    labeled = lookup_join(
        with_label(predictions, batches), categories, ["product_id"], "inner"
    )
    metrics = labeled.groupBy("batch_date", "category").agg(*_precision_aggregates())
    return top_k(metrics, ["batch_date"], [desc("precision"), "category"], k)


def compute_segment_bias(
    predictions: DataFrame, batches: DataFrame, outlets: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare mean score, recommendation rate and purchase rate by region, trade channel, package and brand."""
    segments = Dimensions.of(
        outlets.select(
            "customer_id", col("region_id").cast("string"), "customer_type"
        ).distinct(),
        products.select("product_id", "package", "brand").distinct(),
    )
    numerators = {
        "mean_probability": F.sum("probability"),
        "recommended_rate": count_if(is_predicted()),
        "bought_rate": F.sum("label"),
    }
    counts = segments.value_counts(
        with_label(predictions, batches),
        segments.columns,
        numerators | {"n": count("*")},
    )
    value = coalesce("text", lit(UNKNOWN)).alias("value")
    return counts.groupBy(col("feature").alias("attribute"), value).agg(
        F.sum("n").alias("scored"),
        *((F.sum(name) / F.sum("n")).alias(name) for name in numerators)
    )
