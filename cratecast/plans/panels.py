"""Labelled customer-product-week panels, and their split into training, validation and test sets."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cratecast.features.matrix import ProcessedData
from cratecast.prepare.cell_panel import CELL_KEY, CELL_VALUES, CellPanel
from cratecast.prepare.cell_store import CellStore
from cratecast.prepare.holdout import (
    STUDY_POLICY,
    TemporalSplit,
    shuffle_rows,
    undersample,
)
from cratecast.prepare.line_panel import HISTORY_COLUMNS, LinePanel
from cratecast.sources import runs
from cratecast.sources.history import PurchaseHistory
from cratecast.sources.landing import batch_dates
from cratecast.sources.runs import RunFolder
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import resolve_output_folder
from cratecast.sources.tables import (
    read_uploaded_file,
    read_inputs,
    read_table,
    read_tables,
    write_table,
)


def _load_panel(spark: SparkSession, data_dir: str) -> LinePanel:
    return LinePanel.of(read_table(spark, data_dir, "purchases"))


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand purchased pairs across all weeks, with a label, the lagged quantity and a rolling mean."""
    return _load_panel(spark, data_dir).rows().drop("order_id")


def undated_weekly_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build and write the weekly panel for purchases that have a week number but no date."""
    panel = LinePanel.of(
        read_uploaded_file(spark, f"{data_dir}/undated_purchases.parquet")
    )
    return write_table(
        panel.rows(), RunFolder.at(spark, output_dir, run_date) / runs.PROCESSED_ROWS
    )


def full_grid_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly panel for all customer-product pairs, including those with no purchases."""
    panel_df = _load_panel(spark, data_dir).stored().rows_of_all_pairs()
    return panel_df.select(*PAIR, "row_no", "week", *HISTORY_COLUMNS, "label")


def build_processed_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Build the weekly panel with outlet and product attributes, and write it to the run folder."""
    processed_df = ProcessedData.of(*read_inputs(spark, data_dir)).rows()
    return write_table(
        processed_df, RunFolder.at(spark, output_dir, run_date) / runs.PROCESSED_ROWS
    )


def last_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known history features of each purchased pair in the weekly panel."""
    return _load_panel(spark, data_dir).last_features()


def leak_free_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one example per purchased pair and week, using only earlier weeks for features to avoid leakage."""
    return (
        CellPanel.of_purchases(read_table(spark, data_dir, "purchases"))
        .rows()
        .select(*CELL_KEY, *CELL_VALUES)
    )


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the leak-free cells, upsert each batch's changes, and return the net changes since the initial load."""
    purchases, batches = read_tables(spark, data_dir, "purchases", "purchase_batches")
    root = resolve_output_folder(spark, output_dir)
    history = PurchaseHistory(spark, root)
    store = CellStore(spark, root)
    for batch_df in (
        purchases,
        *(batches.filter(col("batch_date") == day) for day in batch_dates(batches)),
    ):
        history.merge(batch_df)
        store.refresh(history)
    return store.changes(after=store.table.commits()[0].version)


def temporal_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the panel as training, validation and test sets, and report each week's set and class counts.

    The training set is undersampled to two negatives per positive, then shuffled.
    """
    panel = _load_panel(spark, data_dir).stored()
    split = TemporalSplit(panel.week_sizes)
    holdout = split.apply(panel.rows())
    folder = RunFolder.at(spark, output_dir, run_date) / runs.HOLDOUT
    return split.weekly_report(
        holdout._replace(train=shuffle_rows(holdout.train, split.train_rows)).write(
            folder
        )
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each set's weeks and positive rate under the offline study's split, before and after undersampling."""
    panel = _load_panel(spark, data_dir).stored()
    split = TemporalSplit(panel.week_sizes, STUDY_POLICY)
    return split.balance_report(split.apply(panel.rows()))


def undersample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all positive panel rows and randomly sample four negatives per positive within each week."""
    panel = _load_panel(spark, data_dir).stored()
    panel_df = panel.rows().select(*PAIR, "week", "order_id", "label")
    return undersample(panel_df, panel.week_sizes, STUDY_POLICY.negatives_per_positive)
