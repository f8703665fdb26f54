"""Backtests of stored predictions against subsequent purchase batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratecast.operators import metrics
from cratecast.operators.joins import lookup_join
from cratecast.reports import backtest, breakdowns
from cratecast.sources.landing import batch_dates
from cratecast.sources.ranked_lists import read_dated_lists, write_dated_lists
from cratecast.sources.schemas import PAIRS, RECOMMENDATIONS
from cratecast.sources.scratch import materialize, resolve_output_folder
from cratecast.sources.tables import read_tables


def _read_backtest_inputs(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    """Read the past predictions, the purchase batches and any extra tables."""
    return read_tables(
        spark, data_dir, "past_predictions", "purchase_batches", *extra_tables
    )


def batch_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each week's ranked pairs as a headerless CSV, then evaluate the full list and its top 3,200."""
    predictions, batches = _read_backtest_inputs(spark, data_dir)
    dates = batch_dates(predictions)
    output_path = f"{resolve_output_folder(spark, output_dir)}/ranked_pairs"
    write_dated_lists(predictions, dates, output_path, PAIRS, header=False)
    return backtest.backtest_lists(
        read_dated_lists(spark, dates, output_path, PAIRS, header=False), dates, batches
    )


def backtest_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precision, recall, F1 and recommendation list length week over week."""
    return backtest.compute_metric_trend(*_read_backtest_inputs(spark, data_dir))


def top_k_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall when recommending only each customer's top k products, for k from 1 to 10."""
    return backtest.backtest_top_k(*_read_backtest_inputs(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's precision, recall and F1 for both classes, with macro and weighted averages."""
    scored = backtest.with_label(*_read_backtest_inputs(spark, data_dir))
    confusion = metrics.confusion_counts(scored, metrics.is_predicted(), ["batch_date"])
    return metrics.class_report_with_averages(confusion, ["batch_date"])


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion counts and exact ROC AUC for each week."""
    return metrics.confusion_and_auc(
        backtest.with_label(*_read_backtest_inputs(spark, data_dir)),
        keys=["batch_date"],
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1 at every threshold from 0.10 to 0.90, and flag the best threshold."""
    return metrics.sweep_thresholds(
        backtest.with_label(*_read_backtest_inputs(spark, data_dir))
    )


def approx_percentile_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recommending only the top 2 or 1 percent of each week's scores."""
    return backtest.evaluate_percentile_cutoffs(*_read_backtest_inputs(spark, data_dir))


def adaptive_threshold_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recall_floor: float = backtest.RECALL_FLOOR,
) -> DataFrame:
    """Write and evaluate each week's list, using the threshold that would have met `recall_floor` the previous week."""
    predictions, batches = _read_backtest_inputs(spark, data_dir)
    report = materialize(
        backtest.compute_adaptive_thresholds(predictions, batches, recall_floor)
    )
    with_threshold = lookup_join(
        predictions, report.select("batch_date", "threshold_pct"), ["batch_date"]
    )
    recommendations = with_threshold.filter(
        col("probability") > col("threshold_pct") / 100
    )
    output_path = f"{resolve_output_folder(spark, output_dir)}/adaptive_lists"
    write_dated_lists(
        recommendations, batch_dates(report), output_path, RECOMMENDATIONS
    )
    return report


def missed_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the false negatives: customer-product pairs that were purchased but not recommended that week."""
    return backtest.find_missed_pairs(*_read_backtest_inputs(spark, data_dir))


def precision_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products recommended, purchased, and both, per week and customer."""
    return breakdowns.compute_customer_precision(
        *_read_backtest_inputs(spark, data_dir)
    )


def precision_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of per-customer precision for each week."""
    return breakdowns.bin_customer_precision(precision_by_customer(spark, data_dir))


def customer_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 customers per week, with their recommended and purchased products, for manual review."""
    return breakdowns.sample_customers(*_read_backtest_inputs(spark, data_dir))


def precision_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten product categories by recommendation precision."""
    return breakdowns.top_categories_by_precision(
        *_read_backtest_inputs(spark, data_dir, "products")
    )


def segment_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted scores with the actual purchase rate for each region, trade channel, package and brand."""
    return breakdowns.compute_segment_bias(
        *_read_backtest_inputs(spark, data_dir, "outlets", "products")
    )
