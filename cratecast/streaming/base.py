"""Base classes for streaming jobs: the file source, the restartable query and incremental aggregation.

Lines can arrive months late and duplicates must be detected at any time, so no watermark can bound the state.
Deduplication state is therefore kept in partitioned tables rather than on the executors. All writes are
idempotent, which gives exactly-once semantics when Spark replays an interrupted micro-batch.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cratecast.operators.joins import broadcast_if_small
from cratecast.sources.increments import IncrementalTable
from cratecast.sources.schemas import PURCHASE_BATCHES

BYTES_PER_TRIGGER = 256 * 1024**3

# Maximum number of micro-batch increments to accumulate before compacting them into one.
MAX_INCREMENTS = 30


class StreamJob(ABC):
    """A job that processes batch files as they arrive and checkpoints its progress in `<root>/streams/<NAME>`."""

    NAME: str

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = f"{root}/streams/{self.NAME}"

    @abstractmethod
    def process(self, batch_df: DataFrame) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start a query that polls a folder every `trigger_interval` (e.g. '1 minute'), or uses availableNow if unset."""
        reader = self.spark.readStream.schema(PURCHASE_BATCHES)
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            reader.parquet(input_path)
            .writeStream.foreachBatch(lambda batch_df, _: self.process(batch_df))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, input_path: str, files_per_trigger: int | None = None) -> None:
        """Process all files that have arrived since the last run, then return."""
        self.start(input_path, files_per_trigger=files_per_trigger).awaitTermination()


class RunningTotals(StreamJob):
    """A job that stores deduplicated rows in `seen` and upserts their aggregates into `totals`."""

    seen: IncrementalTable
    totals: IncrementalTable

    @abstractmethod
    def remember(self, batch_df: DataFrame) -> None:
        """Deduplicate the micro-batch against `seen` and append the new rows."""

    @abstractmethod
    def contributions(self, new_rows: DataFrame) -> DataFrame:
        """Convert newly seen rows into deltas with the columns of `totals`."""

    @abstractmethod
    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions that merge a key's deltas and existing totals."""

    def process(self, batch_df: DataFrame) -> None:
        self.remember(batch_df)
        keys = list(self.totals.keys)
        seen_version = self.seen.version
        deltas = self.contributions(self.seen.added(after=self.totals.source_version))
        updates = deltas.groupBy(*keys).agg(*self.aggregates())
        if self.totals.version:
            candidate_totals = self.totals.stored_beside(deltas)
            existing_totals = candidate_totals.join(
                broadcast_if_small(updates.select(*keys)), keys, "left_semi"
            )
            updates = (
                self.totals.latest(existing_totals)
                .unionByName(updates)
                .groupBy(*keys)
                .agg(*self.aggregates())
            )
        self.totals.append(updates, source_version=seen_version)
        for table in (self.seen, self.totals):
            table.limit_increments(MAX_INCREMENTS)

    def result(self) -> DataFrame:
        """Return the current totals."""
        return self.totals.current()
