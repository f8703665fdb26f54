"""Recommendation lists for the sales team, built from stored predictions."""

from pyspark.sql import DataFrame, SparkSession

from cratecast.operators.metrics import is_predicted
from cratecast.reports import recommendations
from cratecast.sources.landing import batch_dates
from cratecast.sources.ranked_lists import read_dated_lists, write_dated_lists
from cratecast.sources.schemas import RECOMMENDATIONS
from cratecast.sources.scratch import resolve_output_folder
from cratecast.sources.tables import read_table


def export_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each week's positive predictions as a ranked CSV, then read back and return the exported lists."""
    predictions = read_table(spark, data_dir, "past_predictions")
    dates = batch_dates(predictions)
    folder = f"{resolve_output_folder(spark, output_dir)}/recommendations"
    write_dated_lists(
        predictions.filter(is_predicted()), dates, folder, RECOMMENDATIONS
    )
    return read_dated_lists(spark, dates, folder, RECOMMENDATIONS)


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each week's recommendation count, customer coverage and predicted probabilities."""
    return recommendations.summarize_recommendations(
        read_table(spark, data_dir, "past_predictions")
    )


def top_five_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each week's call list: the top five products per customer by predicted probability."""
    return recommendations.top_k_per_customer(
        read_table(spark, data_dir, "past_predictions"), 5
    )


def top_hundred_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 100 recommendations by predicted probability."""
    return recommendations.top_k_overall(
        read_table(spark, data_dir, "past_predictions"), 100
    )


def most_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top five customers and top five products by recommendation count."""
    return recommendations.most_recommended(
        read_table(spark, data_dir, "past_predictions"), 5
    )
