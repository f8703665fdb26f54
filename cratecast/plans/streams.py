"""Streaming jobs, each of which runs until it has processed all available purchase batches."""

from pyspark.sql import DataFrame, SparkSession

from cratecast.sources import files
from cratecast.sources.scratch import resolve_output_folder
from cratecast.sources.tables import read_table
from cratecast.streaming.base import StreamJob
from cratecast.streaming.hits import PredictionHits
from cratecast.streaming.ingest import HistoryIngest
from cratecast.streaming.sales import DailyCategoryTotals, WeeklyPairTotals


def _process_available_batches(job: StreamJob, data_dir: str) -> None:
    if not files.exists(job.spark, f"{data_dir}/purchase_batches.parquet"):
        raise FileNotFoundError(f"{data_dir} has no purchase_batches.parquet")
    # A file stream source requires a directory or glob; this glob matches the table as either a file or a directory.
    job.catch_up(f"{data_dir}/{{purchase_batches.parquet}}")


def stream_history_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the batches into the purchase history, and return the lines added since the initial load."""
    job = HistoryIngest(spark, resolve_output_folder(spark, output_dir))
    if not job.history.version:
        job.history.merge(read_table(spark, data_dir, "purchases"))
    _process_available_batches(job, data_dir)
    return job.history.added(after=job.history.table.commits()[0].version)


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the batches into a table of weekly totals per customer-product pair."""
    job = WeeklyPairTotals(spark, resolve_output_folder(spark, output_dir))
    _process_available_batches(job, data_dir)
    return job.result()


def stream_daily_category_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the batches into a table of daily sales per product category."""
    job = DailyCategoryTotals(
        spark,
        resolve_output_folder(spark, output_dir),
        read_table(spark, data_dir, "products"),
    )
    _process_available_batches(job, data_dir)
    return job.result()


def stream_prediction_hits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match streamed batches against stored predictions, updating each week's precision and recall."""
    job = PredictionHits(
        spark,
        resolve_output_folder(spark, output_dir),
        read_table(spark, data_dir, "past_predictions"),
    )
    _process_available_batches(job, data_dir)
    return job.result()
