"""Binary classification metrics, computed from rows with a `label` (0 or 1) and a `probability`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    rint,
    row_number,
    stack,
    struct,
    try_divide,
    when,
)

from cratecast.functions.literals import array_literal
from cratecast.functions.numeric import coalesce_zero, safe_divide
from cratecast.operators.ordering import OrderedGroups
from cratecast.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

# Candidate thresholds in percent: a fine grid for the offline study and a coarser one for the weekly job.
FINE_THRESHOLDS = range(10, 91)
COARSE_THRESHOLDS = range(10, 91, 2)


def is_predicted(threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Check whether a purchase is predicted. The probability must be strictly greater than the threshold."""
    return col("probability") > threshold


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    """Add the `threshold` and the resulting 0/1 `prediction`."""
    return scored.withColumns(
        {"threshold": lit(threshold), "prediction": is_predicted(threshold).cast("int")}
    )


def confusion_counts(
    df: DataFrame, predicted: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Count tp, fp, fn and tn per key."""
    is_positive = col("label") == 1
    return df.groupBy(*keys).agg(
        count_if(predicted & is_positive).alias("tp"),
        count_if(predicted & ~is_positive).alias("fp"),
        count_if(~predicted & is_positive).alias("fn"),
        count_if(~predicted & ~is_positive).alias("tn"),
    )


def with_rates(confusion: DataFrame) -> DataFrame:
    """Add the class sizes, accuracy, precision, recall and both classes' F1 to confusion counts."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    return confusion.withColumns(
        {
            "n_rows": tp + fp + fn + tn,
            "positives": tp + fn,
            "negatives": fp + tn,
            "accuracy": safe_divide(tp + tn, tp + fp + fn + tn),
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
            "f1_negative": safe_divide(2 * tn, 2 * tn + fp + fn),
        }
    )


def class_report(confusion: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return support, predicted, correct, precision, recall and f1 for each key and label."""
    tp, fp, fn, tn = map(col, ("tp", "fp", "fn", "tn"))
    class_counts = stack(
        lit(2), lit(0), tn + fp, tn + fn, tn, lit(1), tp + fn, tp + fp, tp
    )
    return confusion.select(
        *keys, class_counts.alias("label", "support", "predicted", "correct")
    ).withColumns(
        {
            "precision": safe_divide("correct", "predicted"),
            "recall": safe_divide("correct", "support"),
            "f1": safe_divide(2 * col("correct"), col("predicted") + col("support")),
        }
    )


def class_report_with_averages(
    confusion: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the per-class metrics ('0', '1') and their 'macro' and support-'weighted' averages for each key."""
    class_metrics = class_report(with_rates(confusion), [*keys, "accuracy"])
    entries = array(col("label").cast("string"), lit("macro"), lit("weighted"))
    weight = when(col("entry") == "weighted", col("support")).otherwise(1)
    return (
        class_metrics.withColumn("entry", explode(entries))
        .groupBy(*keys, "entry")
        .agg(
            *(
                safe_divide(F.sum(weight * col(name)), F.sum(weight)).alias(name)
                for name in ("precision", "recall", "f1")
            ),
            F.sum("support").alias("support"),
            F.max("accuracy").alias("accuracy"),
        )
    )


def _count_classes(scored: DataFrame, *keys: Column | str) -> DataFrame:
    return scored.groupBy(*keys).agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )


def confusion_and_auc(
    scored: DataFrame, threshold: float = DEFAULT_THRESHOLD, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute tp, fp, fn, tn and the exact `roc_auc` per key in one pass over the input.

    Tied scores count as half a concordant pair. The AUC is null when either class is absent.
    """
    positives = col("positives")
    negatives = col("negatives")
    predicted = is_predicted(threshold)
    counts = materialize(_count_classes(scored, *keys, "probability"))
    cumulative = (
        OrderedGroups.of(counts, keys, ["probability"])
        .with_running_sums(negatives_upto=negatives)
        .rows
    )
    concordant_pairs = F.sum(positives * (col("negatives_upto") - negatives / 2))
    return cumulative.groupBy(*keys).agg(
        coalesce_zero(F.sum(when(predicted, positives))).alias("tp"),
        coalesce_zero(F.sum(when(predicted, negatives))).alias("fp"),
        coalesce_zero(F.sum(when(~predicted, positives))).alias("fn"),
        coalesce_zero(F.sum(when(~predicted, negatives))).alias("tn"),
        try_divide(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
    )


def sweep_thresholds(
    scored: DataFrame, threshold_pcts: range = FINE_THRESHOLDS, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute tp, fp, fn and f1 per key and `threshold_pct`.

    `is_best` marks the lowest threshold with the highest nonzero F1. Rows are binned once, by the highest whole
    percent that their probability exceeds, so at most 101 bins per key are evaluated against the thresholds.
    """
    nearest_pct = rint(col("probability") * 100)
    exceeded_pct = when(col("probability") > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    return sweep_counts(
        _count_classes(scored, *keys, exceeded_pct.alias("exceeded")),
        threshold_pcts,
        keys,
    )


def confusion_at(counts: DataFrame, threshold_pct: int) -> DataFrame:
    """Compute tp, fp, fn and tn at one threshold, from the same binned counts that `sweep_counts` takes."""
    is_above = col("exceeded") >= threshold_pct
    cells = {"tp": (is_above, "positives"), "fp": (is_above, "negatives")}
    cells |= {"fn": (~is_above, "positives"), "tn": (~is_above, "negatives")}
    return counts.agg(
        *(
            coalesce_zero(F.sum(when(condition, col(column)))).alias(name)
            for name, (condition, column) in cells.items()
        )
    )


def sweep_counts(
    counts: DataFrame, threshold_pcts: range = FINE_THRESHOLDS, keys: Sequence[str] = ()
) -> DataFrame:
    """Run the threshold sweep on `positives` and `negatives` counts binned by key and highest whole percent `exceeded`."""
    histograms = counts.groupBy(*keys).agg(
        collect_list(struct("exceeded", "positives", "negatives")).alias("bins")
    )

    def sum_bins(field: str, comparison: str) -> Column:
        return expr(
            f"aggregate(bins, 0L, (n, b) -> n + if(b.exceeded {comparison} threshold_pct, b.{field}, 0))"
        )

    confusion = {
        "tp": sum_bins("positives", ">="),
        "fp": sum_bins("negatives", ">="),
        "fn": sum_bins("positives", "<"),
    }
    f1_window = Window.partitionBy(*keys).orderBy(desc("f1"), "threshold_pct")
    return (
        histograms.withColumn(
            "threshold_pct", explode(array_literal(threshold_pcts, "int"))
        )
        .withColumns(confusion)
        .drop("bins")
        .withColumn(
            "f1", safe_divide(2 * col("tp"), 2 * col("tp") + col("fp") + col("fn"))
        )
        .withColumn("is_best", (row_number().over(f1_window) == 1) & (col("f1") > 0))
    )
