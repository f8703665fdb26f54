"""Continuous ingestion into the purchase history."""

from pyspark.sql import DataFrame, SparkSession

from cratecast.sources.history import PurchaseHistory
from cratecast.streaming.base import MAX_INCREMENTS, StreamJob


class HistoryIngest(StreamJob):
    """Deduplicates incoming lines and appends them to the history uncleaned, no matter how late they arrive."""

    NAME = "history"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.history = PurchaseHistory(spark, root)

    def process(self, batch_df: DataFrame) -> None:
        self.history.merge(batch_df)
        self.history.table.limit_increments(MAX_INCREMENTS)
