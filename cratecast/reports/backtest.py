"""Backtests of each week's predictions against the actual purchases in its batch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    stack,
    when,
)

from cratecast.functions.numeric import coalesce_zero, safe_divide
from cratecast.operators.joins import lookup_join
from cratecast.operators.metrics import FINE_THRESHOLDS, sweep_thresholds
from cratecast.reports.quality import SKETCH_ACCURACY
from cratecast.reports.recommendations import top_k_per_customer
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import create_small_table

BATCH_PAIR_KEY = ["batch_date", *PAIR]
BATCH_CUSTOMER_KEY = ["batch_date", "customer_id"]

# Size of the truncated list: about one week's purchased pairs at the time the policy was chosen.
SHORT_LIST_SIZE = 3200

# Minimum recall that a list should reach, and the threshold (in percent) used for the first batch.
RECALL_FLOOR = 0.5
INITIAL_THRESHOLD_PCT = 50


def bought_pairs(batches: DataFrame) -> DataFrame:
    """Return the distinct non-null customer-product pairs in each batch, ignoring all other columns."""
    return batches.select(*BATCH_PAIR_KEY).dropna().distinct()


def with_label(predictions: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `label`: 1 if the pair appears in the prediction's target batch, otherwise 0."""
    positives = bought_pairs(batches).withColumn("label", lit(1))
    return predictions.join(positives, BATCH_PAIR_KEY, "left").fillna({"label": 0})


def _with_list_metrics(counts: DataFrame, batches: DataFrame) -> DataFrame:
    """Add the purchased pair count and evaluation metrics, given `predictions` and `tp` per batch date."""
    actual_counts = (
        bought_pairs(batches)
        .groupBy("batch_date")
        .agg(count("*").alias("bought_pairs"))
    )
    tp = col("tp")
    predicted = col("predictions")
    actual = col("bought_pairs")
    return (
        counts.join(actual_counts, "batch_date", "left")
        .fillna({"bought_pairs": 0})
        .withColumns(
            {
                "fp": predicted - tp,
                "fn": actual - tp,
                "precision": safe_divide(tp, predicted),
                "recall": safe_divide(tp, actual),
                "f1": safe_divide(2 * tp, predicted + actual),
                "internal_f1": safe_divide(2 * tp, predicted + tp),
                "predictions_per_pair": safe_divide(predicted, actual),
            }
        )
    )


def backtest_lists(
    ranked_lists: DataFrame,
    dates: Sequence[date],
    batches: DataFrame,
    top_n: int = SHORT_LIST_SIZE,
) -> DataFrame:
    """Evaluate each date's list (ranked by `position`), even if empty, in full and truncated to `top_n` pairs.

    Unlike `f1`, `internal_f1` ignores purchases that were never recommended, so it overstates performance.
    """
    in_top_n = col("position") <= top_n
    is_hit = col("label") == 1
    conditions = {
        "all": lit(True),
        "hits": is_hit,
        "short": in_top_n,
        "short_hits": in_top_n & is_hit,
    }
    grouped = with_label(ranked_lists, batches).groupBy("batch_date")
    batch_counts = grouped.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    policies = stack(
        lit(2), lit("all"), "all", "hits", lit(f"top_{top_n}"), "short", "short_hits"
    )
    counts = (
        create_small_table(
            ranked_lists.sparkSession,
            ({"batch_date": day} for day in dates),
            "batch_date date",
        )
        .join(batch_counts, "batch_date", "left")
        .fillna(0)
        .select("batch_date", policies.alias("policy", "predictions", "tp"))
    )
    return _with_list_metrics(counts, batches).select(
        *("batch_date", "policy", "predictions", "bought_pairs", "tp", "fp", "fn"),
        *("precision", "recall", "f1", "internal_f1", "predictions_per_pair"),
    )


def backtest_top_k(
    predictions: DataFrame, batches: DataFrame, max_k: int = 10
) -> DataFrame:
    """Evaluate recommending only the top k products per customer, for k from 1 to `max_k`."""
    by_position = (
        with_label(top_k_per_customer(predictions, max_k), batches)
        .groupBy("batch_date", "position")
        .agg(count("*").alias("predictions"), F.sum("label").alias("tp"))
    )
    counts = (
        by_position.withColumn("k", explode(sequence("position", lit(max_k))))
        .groupBy("batch_date", "k")
        .agg(F.sum("predictions").alias("predictions"), F.sum("tp").alias("tp"))
    )
    return _with_list_metrics(counts, batches).select(
        "batch_date",
        "k",
        "predictions",
        "bought_pairs",
        "tp",
        "precision",
        "recall",
        "f1",
    )


def compute_metric_trend(predictions: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute full-list metrics per batch date, along with their change from the previous batch date."""
    counts = (
        with_label(predictions, batches)
        .groupBy("batch_date")
        .agg(count("*").alias("predictions"), F.sum("label").alias("tp"))
    )
    date_window = Window.orderBy("batch_date")
    metrics = ("precision", "recall", "f1", "predictions_per_pair")
    changes = [
        (col(name) - lag(name).over(date_window)).alias(f"{name}_change")
        for name in metrics
    ]
    return _with_list_metrics(counts, batches).select(
        "batch_date", "predictions", "bought_pairs", *metrics, *changes
    )


def compute_adaptive_thresholds(
    predictions: DataFrame, batches: DataFrame, recall_floor: float = RECALL_FLOOR
) -> DataFrame:
    """Evaluate each date at the highest `threshold_pct` that met the recall floor on the previous date.

    The threshold falls back to 0 if none qualified. Hits are counted at every threshold in a single pass,
    and the remaining steps use only those counts.
    """
    sweep = sweep_thresholds(
        with_label(predictions, batches), range(FINE_THRESHOLDS.stop), ["batch_date"]
    )
    meets_floor = (col("bought_pairs") > 0) & (col("recall") >= recall_floor)
    metrics = _with_list_metrics(
        sweep.withColumn("predictions", col("tp") + col("fp")), batches
    )
    metrics = materialize(metrics.withColumn("floor_met", meets_floor))
    candidate = when(
        col("floor_met") & (col("threshold_pct") >= FINE_THRESHOLDS.start),
        col("threshold_pct"),
    )
    best_thresholds = metrics.groupBy("batch_date").agg(
        coalesce_zero(F.max(candidate)).alias("best")
    )
    threshold = (
        lag("best", default=INITIAL_THRESHOLD_PCT)
        .over(Window.orderBy("batch_date"))
        .alias("threshold_pct")
    )
    return metrics.join(
        best_thresholds.select("batch_date", threshold), ["batch_date", "threshold_pct"]
    ).select(
        "batch_date",
        "threshold_pct",
        "predictions",
        "bought_pairs",
        "tp",
        "precision",
        "recall",
        "floor_met",
    )


def find_missed_pairs(predictions: DataFrame, batches: DataFrame) -> DataFrame:
    """Return purchased pairs that were not predicted, flagging whether the customer had any predictions."""
    missed = bought_pairs(batches).join(predictions, BATCH_PAIR_KEY, "left_anti")
    covered_customers = (
        predictions.select(*BATCH_CUSTOMER_KEY)
        .distinct()
        .withColumn("customer_had_list", lit(True))
    )
    return lookup_join(missed, covered_customers, BATCH_CUSTOMER_KEY).fillna(
        {"customer_had_list": False}
    )


def evaluate_percentile_cutoffs(
    predictions: DataFrame, batches: DataFrame, percentiles: tuple[int, ...] = (98, 99)
) -> DataFrame:
    """Set cutoffs at approximate percentiles of each date's scores, and count exactly the predictions above them."""
    quantiles = percentile_approx(
        "probability", [percentile / 100 for percentile in percentiles], SKETCH_ACCURACY
    )
    # Approximate percentiles depend on input order, so materialize them to report and apply the same cutoffs.
    cutoffs = materialize(
        predictions.groupBy("batch_date")
        .agg(
            count("*").alias("scored"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("cutoffs"),
        )
        .select(
            "batch_date", "scored", explode("cutoffs").alias("percentile", "cutoff")
        )
    )
    above_cutoff = lookup_join(predictions, cutoffs, ["batch_date"], "inner").filter(
        col("probability") > col("cutoff")
    )
    counts = (
        with_label(above_cutoff, batches)
        .groupBy("batch_date", "percentile")
        .agg(count("*").alias("recommended"), F.sum("label").alias("hits"))
    )
    return cutoffs.join(counts, ["batch_date", "percentile"], "left").select(
        *("batch_date", "percentile", "scored", "cutoff"),
        coalesce_zero("recommended").alias("recommended"),
        coalesce_zero("hits").alias("hits"),
        safe_divide("hits", "recommended").alias("precision"),
    )
