"""Feature importance for tree models, computed from their splits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, get, lag, lit, row_number, when

from cratecast.functions.numeric import coalesce_zero, safe_divide
from cratecast.operators.ordering import top_k


def load_model_splits(
    spark: SparkSession, path: str, feature_names: Sequence[str]
) -> DataFrame:
    """Load the splits of a saved Spark tree ensemble: feature, cover (row count) and gain (total loss reduction)."""
    nodes = (
        spark.read.parquet(f"{path}/data")
        .select("nodeData.*")
        .filter(col("leftChild") >= 0)
    )
    return nodes.select(
        get(lit(list(feature_names)), col("split.featureIndex")).alias("feature"),
        col("rawCount").alias("cover"),
        (col("gain") * col("rawCount")).alias("gain"),
    )


def _aggregate_by_feature(splits: DataFrame, *keys: str) -> DataFrame:
    return splits.groupBy(*keys, "feature").agg(
        count("*").alias("weight"),
        avg("cover").alias("mean_cover"),
        avg("gain").alias("mean_gain"),
    )


def top_k_features(splits: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` features by 'weight' (split count), 'cover' (mean row count) and 'gain' (mean gain)."""
    importances = _aggregate_by_feature(splits).toDF(
        "feature", "weight", "cover", "gain"
    )
    scores = importances.unpivot(
        "feature", ["weight", "cover", "gain"], "measure", "score"
    )
    ranked = top_k(scores, ["measure"], [desc("score"), "feature"], k)
    return ranked.select("measure", "position", "feature", "score")


def importance_trend(nodes: DataFrame) -> DataFrame:
    """Return importance measures, gain share and its change from the previous model, per exported model and feature."""
    model_window = Window.partitionBy("model_date")
    shares = _aggregate_by_feature(
        nodes.filter(col("feature") != "leaf"), "model_date"
    ).withColumns(
        {
            "gain_share": safe_divide(
                "mean_gain", F.sum("mean_gain").over(model_window)
            ),
            "gain_position": row_number().over(
                model_window.orderBy(desc("mean_gain"), "feature")
            ),
        }
    )
    model_dates = nodes.select("model_date").distinct()
    model_dates = model_dates.withColumn(
        "preceding", lag("model_date").over(Window.orderBy("model_date"))
    )
    previous_shares = shares.select("model_date", "feature", "gain_share").toDF(
        "preceding", "feature", "earlier_share"
    )
    share_change = when(
        col("preceding").isNotNull(), col("gain_share") - coalesce_zero("earlier_share")
    )
    return (
        shares.join(model_dates, "model_date")
        .join(previous_shares, ["preceding", "feature"], "left")
        .select(*shares.columns, share_change.alias("share_change"))
    )
