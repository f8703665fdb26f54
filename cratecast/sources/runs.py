"""Layout of the dated run folders that store each run's inputs and outputs."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from cratecast.sources import files
from cratecast.sources.scratch import resolve_output_folder

# Paths relative to a run folder.
INPUTS = "data"
HISTORY_VERSIONS = "history_versions.json"
LINES = "data_processed/lines.parquet"
PAIR_HISTORIES = "data_processed/pair_histories.parquet"
OUTLET_ATTRIBUTES = "data_processed/outlets.parquet"
OUTLET_FINGERPRINT = "data_processed/outlets_fingerprint.txt"
PRODUCT_ATTRIBUTES = "data_processed/products.parquet"
PROCESSED_ROWS = "data_processed/rows.parquet"
HOLDOUT = "holdout"
STATISTICS = "feature_stats"
FEATURES = "features/sets"
ENCODER = "features/features.bin"
DRIFT_PROFILE = "drift_detection/profile.parquet"
DRIFT_REPORT = "drift_detection/report.json"
DRIFT_FLAG = "drift_detection/drift_detected.txt"
COMPARISON = "train/comparison.parquet"
TRIALS = "train/trials.parquet"
SETTINGS = "train/settings.json"
TRAINED = "train/final"
TEST_SCORES = "train/test_scores.parquet"
CLASS_REPORT = "train/class_report.json"
METRICS = "train/metrics.json"
BUNDLE = "model_export"
MODEL_NODES = "model_nodes.parquet"
PREDICTIONS = "predictions/scores.parquet"
RECOMMENDATIONS = "predictions/recommendations.csv"
FINISHED_STAGES = "finished"
RECORD = "record.json"

# Paths relative to a model bundle.
MODEL_FILE = "model.bin"
ENCODER_FILE = "features.bin"
THRESHOLD_FILE = "threshold.txt"
METRICS_FILE = "metrics.json"
PROVENANCE_FILE = "provenance.json"

REQUIRED_INPUTS = ("outlets.parquet", "products.parquet", "purchases.parquet")


@dataclass(frozen=True)
class RunFolder:
    """The folder `<root>/<run date>`. Use the `/` operator with a relative path to get a full path."""

    root: str
    run_date: date

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, run_date: date | None
    ) -> RunFolder:
        """Return a run folder, defaulting to today's date and a new root in the shared folder."""
        return cls(resolve_output_folder(spark, root), run_date or date.today())

    @classmethod
    def of_path(cls, path: str) -> RunFolder:
        """Parse a `<root>/<run date>` path into a run folder."""
        root, _, name = path.rstrip("/").rpartition("/")
        return cls(root or ".", date.fromisoformat(name))

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.root}/{self.run_date.isoformat()}/{relative_path}"

    def input(self, table: str) -> str:
        """Return the path of one of the run's input tables."""
        return self / f"{INPUTS}/{table}.parquet"


def list_run_folders(spark: SparkSession, root: str) -> list[RunFolder]:
    """List the run folders under a root, oldest first."""
    names = files.list_names(spark, root)
    return [
        RunFolder(root, date.fromisoformat(name))
        for name in names
        if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
    ]


def find_missing_inputs(spark: SparkSession, run: RunFolder) -> list[str]:
    """Return the names of the required input files missing from the run folder."""
    return [
        name
        for name in REQUIRED_INPUTS
        if not files.exists(spark, run / f"{INPUTS}/{name}")
    ]


def has_bundle(spark: SparkSession, run: RunFolder) -> bool:
    """Return whether the run has a complete model bundle, based on the provenance file, which is written last."""
    provenance_path = run / f"{BUNDLE}/{PROVENANCE_FILE}"
    return files.exists(spark, provenance_path) and bool(
        files.read_text(spark, provenance_path)
    )
