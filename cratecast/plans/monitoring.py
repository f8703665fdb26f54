"""Data and run monitoring: drift detection, retraining decisions and model quality over time."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cratecast.features.matrix import ProcessedData
from cratecast.monitoring import batch_drift, drift, registry
from cratecast.operators.dimensions import Dimensions
from cratecast.operators.two_sample import value_shares
from cratecast.prepare.attributes import build_product_attributes
from cratecast.prepare.line_panel import LinePanel
from cratecast.sources.runs import RunFolder
from cratecast.sources.scratch import resolve_output_folder
from cratecast.sources.tables import (
    read_inputs,
    read_table,
    read_tables,
    create_small_table,
    write_table,
)

DRIFT_RESULT_SCHEMA = """
    baseline_rows bigint, recent_rows bigint, features_analyzed int, drifted_features string, drift_score double,
    drift_detected boolean
"""


def _count_training_and_recent_values(
    data: ProcessedData, features: list[str]
) -> DataFrame:
    return data.attributes.value_counts(
        data.panel.rows(), features, drift.side_weights(data.split)
    )


def _count_categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    products = Dimensions.of(
        build_product_attributes(read_table(spark, data_dir, "products"))
    )
    data = ProcessedData(
        LinePanel.of(read_table(spark, data_dir, "purchases")).stored(), products
    )
    return _count_training_and_recent_values(data, drift.CATEGORICAL_FEATURES)


def detect_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Check the last two weeks for drift that requires retraining, and write the run's drift report and flag."""

    def count_values() -> DataFrame:
        data = ProcessedData.of(*read_inputs(spark, data_dir), zones=False)
        return _count_training_and_recent_values(data, drift.WATCHED_FEATURES)

    report = drift.report_drift(
        spark, RunFolder.at(spark, output_dir, run_date), count_values, "training weeks"
    )
    return create_small_table(spark, [asdict(report)], DRIFT_RESULT_SCHEMA)


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each numeric feature's distribution in the last two weeks against the training weeks."""
    data = ProcessedData.of(*read_inputs(spark, data_dir), zones=False)
    return drift.numeric_tests(
        _count_training_and_recent_values(data, drift.NUMERIC_FEATURES)
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the category and brand distributions in the last two weeks against the training weeks."""
    return drift.categorical_tests(_count_categorical_values(spark, data_dir))


def category_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category and brand shares between the training weeks and the last two weeks to diagnose drift."""
    return value_shares(_count_categorical_values(spark, data_dir))


def run_to_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each batch, test its run's latest history features for drift against the previous run's data."""
    return batch_drift.detect_drift_between_runs(
        *read_tables(spark, data_dir, "purchases", "purchase_batches")
    )


def approx_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each batch's raw sales for drift against the history, before any panel is built."""
    tables = read_tables(
        spark, data_dir, "purchases", "purchase_batches", "outlets", "products"
    )
    return batch_drift.detect_batch_drift(*tables).withColumnRenamed(
        "n_recent", "n_batch"
    )


def retrain_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each past run should train a model or reuse an earlier one, with the reason."""
    return registry.retrain_decisions(read_table(spark, data_dir, "run_artifacts"))


def reuse_previous_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the previous model bundle to each run that detected no drift, and record its provenance."""
    artifacts = read_table(spark, data_dir, "run_artifacts")
    root = resolve_output_folder(spark, output_dir)
    provenance = write_table(
        registry.reuse_records(artifacts), f"{root}/model_provenance.parquet"
    )
    bundles = registry.reused_files(artifacts, provenance)
    return write_table(
        bundles, f"{root}/reused_artifacts.parquet", partition_by=["run_date"]
    )


def run_metrics_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exported metrics of all runs to a table with one row per run."""
    history = registry.metrics_history(read_table(spark, data_dir, "run_artifacts"))
    return write_table(
        history, f"{resolve_output_folder(spark, output_dir)}/run_metrics.parquet"
    )
