"""Streaming sales totals by event time: late-arriving lines count toward the day and week of their purchase."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cratecast.functions.weeks import running_week
from cratecast.operators.joins import lookup_join
from cratecast.prepare.cell_panel import CELL_KEY
from cratecast.prepare.cleaning import to_purchase_lines, filter_valid_sales
from cratecast.reports.breakdowns import UNKNOWN
from cratecast.sources.history import PurchaseHistory
from cratecast.sources.increments import IncrementalTable
from cratecast.streaming.base import RunningTotals


class SalesTotals(RunningTotals):
    """Aggregates cleaned lines, deduplicated across batches, into totals partitioned by the period in `partition_col`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        partition_col: str,
        keys: list[str],
    ) -> None:
        super().__init__(spark, root)
        self._sales = PurchaseHistory(spark, self.folder)
        self.seen = self._sales.table
        self.totals = IncrementalTable(
            spark,
            f"{self.folder}/totals",
            StructType.fromDDL(schema),
            partition_col,
            keys,
        )

    @abstractmethod
    def keyed(self, lines: DataFrame) -> DataFrame:
        """Add the remaining columns required by `totals` to the cleaned lines."""

    def remember(self, batch_df: DataFrame) -> None:
        self._sales.merge(filter_valid_sales(batch_df))

    def contributions(self, new_rows: DataFrame) -> DataFrame:
        return self.keyed(
            to_purchase_lines(new_rows, running_week).withColumn("n_lines", lit(1))
        )

    def aggregates(self) -> list[Column]:
        return [F.sum("n_lines").alias("n_lines"), F.sum("items").alias("items")]


class WeeklyPairTotals(SalesTotals):
    """Line count, item total and latest purchase time per customer-product pair and running week."""

    NAME = "weekly-totals"
    SCHEMA = """
        customer_id bigint, product_id bigint, week int, n_lines bigint, items bigint, last_purchase timestamp_ntz
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, self.SCHEMA, "week", CELL_KEY)

    def keyed(self, lines: DataFrame) -> DataFrame:
        return lines.withColumnRenamed("purchase_date", "last_purchase")

    def aggregates(self) -> list[Column]:
        return [*super().aggregates(), F.max("last_purchase").alias("last_purchase")]


class DailyCategoryTotals(SalesTotals):
    """Line count and item total per day and product category."""

    NAME = "daily-categories"
    SCHEMA = "purchase_day date, category string, n_lines bigint, items bigint"

    def __init__(self, spark: SparkSession, root: str, products: DataFrame) -> None:
        super().__init__(
            spark, root, self.SCHEMA, "purchase_day", ["purchase_day", "category"]
        )
        self._categories = products.select("product_id", "category").distinct()

    def keyed(self, lines: DataFrame) -> DataFrame:
        lines_with_category = lookup_join(
            lines, self._categories, ["product_id"]
        ).fillna({"category": UNKNOWN})
        return lines_with_category.withColumn(
            "purchase_day", col("purchase_date").cast("date")
        )
