"""Views of scored pairs (batch_date, customer_id, product_id, week, probability) for the sales force."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    count_distinct,
    desc,
    lit,
    stack,
    when,
)

from cratecast.operators.metrics import is_predicted
from cratecast.operators.ordering import top_k
from cratecast.sources.ranked_lists import best_first

DISPLAY_DECIMALS = 4


def summarize_recommendations(predictions: DataFrame) -> DataFrame:
    """Summarize each batch date: scored pairs, plus the count, coverage and probabilities of its recommendations."""
    customer, product, week, probability = (
        when(is_predicted(), col(name))
        for name in ("customer_id", "product_id", "week", "probability")
    )
    return predictions.groupBy("batch_date").agg(
        count("*").alias("scored"),
        count(probability).alias("recommendations"),
        count_distinct(customer).alias("customers"),
        count_distinct(product).alias("products"),
        F.max(week).alias("target_week"),
        avg(probability).alias("mean_probability"),
        F.min(probability).alias("min_probability"),
        F.max(probability).alias("max_probability"),
    )


def top_k_per_customer(predictions: DataFrame, k: int) -> DataFrame:
    """Return the top `k` products by probability for each batch date and customer, ignoring the threshold."""
    return top_k(
        predictions,
        ["batch_date", "customer_id"],
        [desc("probability"), "product_id"],
        k,
    )


def top_k_overall(predictions: DataFrame, k: int) -> DataFrame:
    """Return the top `k` recommendations for each batch date, with probabilities rounded for display."""
    ranked = top_k(predictions.filter(is_predicted()), ["batch_date"], best_first(), k)
    rounded_probability = bround("probability", DISPLAY_DECIMALS).alias("probability")
    return ranked.select(
        "batch_date",
        "position",
        "customer_id",
        "product_id",
        "week",
        rounded_probability,
    )


def most_recommended(predictions: DataFrame, k: int) -> DataFrame:
    """Return the top `k` customers and top `k` products by recommendation count for each batch date."""
    entities = stack(
        lit(2), lit("customer"), "customer_id", lit("product"), "product_id"
    )
    counts = (
        predictions.filter(is_predicted())
        .select("batch_date", entities.alias("entity", "entity_id"))
        .groupBy("batch_date", "entity", "entity_id")
        .agg(count("*").alias("recommendations"))
    )
    ranked = top_k(
        counts, ["batch_date", "entity"], [desc("recommendations"), "entity_id"], k
    )
    return ranked.select(
        "batch_date", "entity", "position", "entity_id", "recommendations"
    )
