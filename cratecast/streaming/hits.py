"""Streaming precision and recall of each week's recommendations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from cratecast.functions.numeric import safe_divide
from cratecast.operators.joins import broadcast_if_small
from cratecast.reports.backtest import BATCH_PAIR_KEY, bought_pairs
from cratecast.sources.increments import IncrementalTable
from cratecast.sources.landing import batch_dates
from cratecast.streaming.base import RunningTotals


class PredictionHits(RunningTotals):
    """Maintains running counts of purchased pairs, predictions and hits (true positives) per batch date."""

    NAME = "prediction-hits"

    def __init__(self, spark: SparkSession, root: str, predictions: DataFrame) -> None:
        super().__init__(spark, root)
        self._predictions = predictions
        pairs_schema = StructType.fromDDL(
            "batch_date date, customer_id bigint, product_id bigint"
        )
        totals_schema = StructType.fromDDL(
            "batch_date date, bought_pairs bigint, predictions bigint, hits bigint"
        )
        self.seen = IncrementalTable(
            spark, f"{self.folder}/bought_pairs", pairs_schema, "batch_date"
        )
        self.totals = IncrementalTable(
            spark,
            f"{self.folder}/totals",
            totals_schema,
            "batch_date",
            keys=["batch_date"],
        )

    def remember(self, batch_df: DataFrame) -> None:
        self.seen.append_unseen(bought_pairs(batch_df))

    def contributions(self, new_rows: DataFrame) -> DataFrame:
        def count_by_date(df: DataFrame, count_col: str) -> DataFrame:
            return df.groupBy("batch_date").agg(count("*").alias(count_col))

        batch_predictions = self._predictions.filter(
            col("batch_date").isin(batch_dates(new_rows))
        )
        hits = batch_predictions.join(
            broadcast_if_small(new_rows), BATCH_PAIR_KEY, "left_semi"
        )
        return (
            count_by_date(new_rows, "bought_pairs")
            .join(count_by_date(batch_predictions, "predictions"), "batch_date", "left")
            .join(count_by_date(hits, "hits"), "batch_date", "left")
            .fillna(0)
        )

    def aggregates(self) -> list[Column]:
        return [
            F.sum("bought_pairs").alias("bought_pairs"),
            F.max("predictions").alias("predictions"),
            F.sum("hits").alias("hits"),
        ]

    def result(self) -> DataFrame:
        metrics = {
            "precision": safe_divide("hits", "predictions"),
            "recall": safe_divide("hits", "bought_pairs"),
        }
        return super().result().withColumns(metrics)
