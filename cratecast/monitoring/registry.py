"""Retraining decisions and metrics history derived from the run artifacts table (run_date, path, content)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    from_json,
    get,
    lit,
    lower,
    md5,
    schema_of_variant,
    unix_date,
    weekday,
    when,
)

from cratecast.sources import files, runs
from cratecast.sources.runs import RunFolder
from cratecast.sources.schemas import RUN_ARTIFACTS
from cratecast.sources.tables import create_small_table

MODEL_PATH = f"{runs.BUNDLE}/{runs.MODEL_FILE}"
METRICS_PATH = f"{runs.BUNDLE}/{runs.METRICS_FILE}"
METRIC_NAMES = ["accuracy", "precision", "recall", "f1_score", "roc_auc", "threshold"]

# A run may reuse the model from a run on the same weekday, at most this many days earlier.
LOOK_BACK_DAYS = 364
REUSE_REASON = "no_drift_detected"


def find_previous_run(spark: SparkSession, run: RunFolder) -> RunFolder | None:
    """Return the most recent earlier run whose model this run may reuse, or None."""
    offsets = (timedelta(days=days) for days in range(7, LOOK_BACK_DAYS + 1, 7))
    candidates = (RunFolder(run.root, run.run_date - offset) for offset in offsets)
    return next(
        (folder for folder in candidates if runs.has_bundle(spark, folder)), None
    )


def decide_retraining(spark: SparkSession, run: RunFolder) -> Row:
    """Return the `retrain_decisions` row for a run whose drift flag has been written."""
    run_folders = [folder for folder in (find_previous_run(spark, run), run) if folder]
    return (
        retrain_decisions(index_runs(spark, run_folders))
        .filter(col("run_date") == run.run_date)
        .first()
    )


def index_runs(spark: SparkSession, folders: Sequence[RunFolder]) -> DataFrame:
    """Build the artifacts table from run folders: drift flags, plus the model and metrics of complete bundles."""
    records = []
    for run in folders:
        text_paths = (
            [runs.DRIFT_FLAG] if files.exists(spark, run / runs.DRIFT_FLAG) else []
        )
        if runs.has_bundle(spark, run):
            records.append({"run_date": run.run_date, "path": MODEL_PATH})
            text_paths.append(METRICS_PATH)
        for path in text_paths:
            records.append(
                {
                    "run_date": run.run_date,
                    "path": path,
                    "content": files.read_text(spark, run / path),
                }
            )
    return create_small_table(spark, records, RUN_ARTIFACTS)


def retrain_decisions(artifacts: DataFrame) -> DataFrame:
    """Return each run's previous model date, drift flag, action ('train' or 'reuse') and reason."""
    path = col("path")
    epoch_day = unix_date("run_date")
    drift_flag = lower(btrim("content", lit(" \t\r\n"))) == "true"
    run_summaries = artifacts.groupBy("run_date").agg(
        F.max(when(path == MODEL_PATH, col("run_date"))).alias("own_model_date"),
        F.max(when(path == runs.DRIFT_FLAG, drift_flag)).alias("drift_flag"),
    )
    look_back_window = (
        Window.partitionBy(weekday("run_date"))
        .orderBy(epoch_day)
        .rangeBetween(-LOOK_BACK_DAYS, -7)
    )
    reason = (
        when(col("previous_model_date").isNull(), "no_previous_model")
        .when(col("drift_flag").isNull(), "drift_unknown")
        .when(col("drift_flag"), "drift_detected")
        .otherwise(REUSE_REASON)
    )
    return (
        run_summaries.withColumn(
            "previous_model_date", F.max("own_model_date").over(look_back_window)
        )
        .select("run_date", "previous_model_date", "drift_flag", reason.alias("reason"))
        .withColumn(
            "action", when(col("reason") == REUSE_REASON, "reuse").otherwise("train")
        )
    )


def reuse_records(artifacts: DataFrame) -> DataFrame:
    """Return the provenance of each run that reuses a model: run_date, copied_from and reason."""
    reuse_decisions = retrain_decisions(artifacts).filter(col("action") == "reuse")
    return reuse_decisions.select(
        "run_date", col("previous_model_date").alias("copied_from"), "reason"
    )


def reused_files(artifacts: DataFrame, provenance: DataFrame) -> DataFrame:
    """List every file of the source bundle under the date of each run that reuses it."""
    bundle_files = artifacts.filter(col("path").startswith(f"{runs.BUNDLE}/"))
    reused_df = provenance.join(
        bundle_files.withColumnRenamed("run_date", "copied_from"), "copied_from"
    )
    return reused_df.select("run_date", "path", "copied_from", "content", "reason")


def metrics_history(artifacts: DataFrame) -> DataFrame:
    """Parse each exported metrics file into a row. `readable` is false unless it is exactly one valid JSON object."""
    # The JSON parser stops after the first value. To detect trailing content, wrap the text in an array and
    # append a sentinel that the text cannot contain.
    sentinel = md5("content")
    wrapped_json = concat(
        lit("["), "content", lit(', {"end_mark": "'), sentinel, lit('"}]')
    )
    schema_fields = ", ".join(
        f"`{name}`: variant" for name in [*METRIC_NAMES, "end_mark"]
    )
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed_df = artifacts.filter(col("path") == METRICS_PATH).withColumn(
        "values",
        from_json(wrapped_json, f"array<struct<{schema_fields}>>", strict_options),
    )
    document = get("values", 0)
    next_element = get("values", 1)
    is_readable = document.isNotNull() & next_element["end_mark"].try_cast(
        "string"
    ).eqNullSafe(sentinel)

    def extract_metric(name: str) -> Column:
        is_numeric = schema_of_variant(document[name]).rlike("^(BIGINT|DOUBLE|DECIMAL)")
        return when(is_readable & is_numeric, document[name].cast("double")).alias(name)

    return parsed_df.select(
        "run_date", is_readable.alias("readable"), *map(extract_metric, METRIC_NAMES)
    )
