"""Feature engineering for the processed dataset. All fitting uses the training weeks only."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from cratecast.features import encoding, statistics
from cratecast.features.calendar import CALENDAR_COLUMNS, with_sampled_dates
from cratecast.features.encoding import FeatureEncoder
from cratecast.features.matrix import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    ProcessedData,
    with_active_one_hot_features,
)
from cratecast.prepare.cleaning import clean_lines, clean_and_partition_lines
from cratecast.prepare.holdout import Holdout, TemporalSplit
from cratecast.prepare.line_panel import LinePanel, count_panel_rows
from cratecast.session import run_in_parallel
from cratecast.sources import runs
from cratecast.sources.runs import RunFolder
from cratecast.sources.schemas import PAIR
from cratecast.sources.tables import read_inputs, read_table


def _training_weeks_filter(purchases: DataFrame) -> Column:
    return TemporalSplit(count_panel_rows(purchases)).is_train


def train_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's activity statistics over the training weeks."""
    purchases = read_table(spark, data_dir, "purchases")
    is_train, lines = run_in_parallel(
        spark,
        lambda: _training_weeks_filter(purchases),
        lambda: clean_and_partition_lines(purchases, ["customer_id"]),
    )
    return lines.map(lambda df: statistics.customer_activity(df.filter(is_train))).rows


def train_product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's time between sales over the training weeks."""
    purchases = read_table(spark, data_dir, "purchases")
    periods = statistics.compute_repurchase_periods(
        clean_lines(purchases), counted=_training_weeks_filter(purchases)
    )
    return periods.withColumnRenamed("n_lines", "train_lines")


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each panel row's month and day from its purchase date, or from a random day in its week."""
    panel_df = with_sampled_dates(
        LinePanel.of(read_table(spark, data_dir, "purchases")).rows()
    )
    return panel_df.select(
        *PAIR,
        "row_no",
        "week",
        "label",
        "week_start",
        "feature_date",
        *CALENDAR_COLUMNS
    )


def numeric_scaling_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation median and scaling range of each numeric feature."""
    data = ProcessedData.of(*read_inputs(spark, data_dir), zones=False)
    return encoding.compute_scaling_parameters(
        data.train_counts(NUMERIC_FEATURES), NUMERIC_FEATURES
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the one-hot vocabulary of the categorical features and flag the values used to impute nulls."""
    data = ProcessedData.of(*read_inputs(spark, data_dir))
    return encoding.vocabulary(
        data.train_counts(CATEGORICAL_FEATURES), CATEGORICAL_FEATURES
    )


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Fit and save the feature encoder, then write features and labels for the training, validation and test sets.

    Rows are encoded with the reloaded encoder, so they match what any later consumer of it would produce.
    """
    run = RunFolder.at(spark, output_dir, run_date)
    data = ProcessedData.of(*read_inputs(spark, data_dir))
    categorical_cols = [*CATEGORICAL_FEATURES, *CALENDAR_COLUMNS]
    counts = data.train_counts([*NUMERIC_FEATURES, *categorical_cols])
    run_in_parallel(
        spark,
        lambda: FeatureEncoder.fit(counts, NUMERIC_FEATURES, categorical_cols).save(
            run / runs.ENCODER
        ),
        lambda: statistics.save_statistics(data.statistics, run / runs.STATISTICS),
    )
    encoded = data.encoded_rows(FeatureEncoder.load(spark, run / runs.ENCODER))
    # Write each set separately, because partitioning the write by `split` would sort all rows in each task.
    holdout = Holdout(
        *(
            encoded.filter(encoded["split"] == name).drop("split")
            for name in Holdout._fields
        )
    )
    return with_active_one_hot_features(holdout.write(run / runs.FEATURES).combined())
