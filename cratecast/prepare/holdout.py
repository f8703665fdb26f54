"""Temporal train/validation/test splits of a panel, with negative undersampling of the training set."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count_if, lit, when

from cratecast.functions.draws import SEED, uniform_draw
from cratecast.functions.weeks import week_array
from cratecast.operators.sampling import StratumQuota, downsample_strata
from cratecast.session import run_in_parallel, task_count
from cratecast.sources.schemas import PAIR
from cratecast.sources.tables import collect_at_most, create_small_table, write_table

# Per-week statistics are collected to the driver. This caps them at about four centuries of weeks.
MAX_WEEKS = 20_000

SHUFFLED_ROWS_PER_TASK = 50_000


class WeekClassCounts(NamedTuple):
    """Counts of positive (label 1) and negative (label 0) panel rows in one week."""

    week: int
    positives: int
    negatives: int

    def kept_negatives(self, negatives_per_positive: int) -> int:
        """Return the number of negative rows that remain after undersampling."""
        return min(self.negatives, negatives_per_positive * self.positives)


class HoldoutPolicy(NamedTuple):
    """Week quantiles at which the training and validation splits end, and the training class ratio."""

    train_share: float
    val_share: float
    negatives_per_positive: int


WEEKLY_POLICY = HoldoutPolicy(0.80, 0.90, 2)
STUDY_POLICY = HoldoutPolicy(0.70, 0.85, 4)


class SplitWeeks(NamedTuple):
    """Training, validation and test weeks, each in ascending order."""

    train: list[int]
    val: list[int]
    test: list[int]


class Holdout(NamedTuple):
    """Training, validation and test DataFrames."""

    train: DataFrame
    val: DataFrame
    test: DataFrame

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Holdout:
        """Apply a transformation to each split."""
        return Holdout(*(transform(df) for df in self))

    def combined(self) -> DataFrame:
        """Union all splits, adding each row's split name as the `split` column."""
        return reduce(
            DataFrame.union,
            (df.withColumn("split", lit(name)) for name, df in self._asdict().items()),
        )

    def write(self, path: str) -> Holdout:
        """Write the splits and return the written copies. `path` also reads as one table partitioned by `split`."""
        writes = [
            partial(write_table, df, f"{path}/split={name}")
            for name, df in self._asdict().items()
        ]
        return Holdout(*run_in_parallel(self.train.sparkSession, *writes))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Holdout:
        """Read splits saved by `write`."""
        return cls(
            *(spark.read.parquet(f"{path}/split={name}") for name in cls._fields)
        )


def distinct_weeks(df: DataFrame) -> list[int]:
    """Collect the distinct weeks in ascending order."""
    return sorted(
        row.week
        for row in collect_at_most(df.select("week").distinct(), MAX_WEEKS, "weeks")
    )


def week_sizes(df: DataFrame) -> list[WeekClassCounts]:
    """Collect the positive and negative row counts per week, sorted by week."""
    counts = df.groupBy("week").agg(
        count_if(col("label") == 1), count_if(col("label") == 0)
    )
    return sorted(
        WeekClassCounts(*row) for row in collect_at_most(counts, MAX_WEEKS, "weeks")
    )


def week_quantile(week_counts: Sequence[WeekClassCounts], quantile: float) -> float:
    """Return the row-weighted, linearly interpolated week quantile of sorted `week_counts`, or 0 if empty."""
    if not week_counts:
        return 0.0
    cumulative = list(
        accumulate(counts.positives + counts.negatives for counts in week_counts)
    )
    rank = (cumulative[-1] - 1) * quantile
    lower, upper = (
        week_counts[bisect_right(cumulative, i)].week
        for i in (math.floor(rank), math.ceil(rank))
    )
    return lower + (upper - lower) * (rank - math.floor(rank))


def undersample(
    df: DataFrame, week_counts: Sequence[WeekClassCounts], ratio: int, seed: int = SEED
) -> DataFrame:
    """Keep all positives and randomly sample at most `ratio` negatives per positive in each week."""
    quotas = {
        counts.week: StratumQuota(counts.kept_negatives(ratio), counts.negatives)
        for counts in week_counts
    }
    return downsample_strata(df, col("label") == 0, "week", PAIR, quotas, seed)


def shuffle_rows(df: DataFrame, estimated_rows: int, seed: int = SEED) -> DataFrame:
    """Randomly order panel rows across even partitions, reproducibly for the same seed and session."""
    key_columns = [*PAIR, "row_no" if "row_no" in df.columns else "week"]
    random_key = uniform_draw("shuffling", *key_columns, seed=seed)
    num_partitions = min(
        task_count(df.sparkSession), estimated_rows // SHUFFLED_ROWS_PER_TASK + 1
    )
    return df.repartition(num_partitions, random_key).sortWithinPartitions(random_key)


@dataclass(frozen=True)
class TemporalSplit:
    """Split of a panel by week according to a policy. Each cutoff belongs to the earlier split."""

    sizes: Sequence[WeekClassCounts]
    policy: HoldoutPolicy = WEEKLY_POLICY

    @property
    def train_cut(self) -> float:
        """Inclusive upper bound of the training weeks."""
        return week_quantile(self.sizes, self.policy.train_share)

    @property
    def val_cut(self) -> float:
        """Inclusive upper bound of the validation weeks."""
        return week_quantile(self.sizes, self.policy.val_share)

    @property
    def is_train(self) -> Column:
        """Whether a row's week is a training week."""
        return col("week") <= math.floor(self.train_cut)

    @property
    def is_test(self) -> Column:
        """Whether a row's week is a test week."""
        return col("week") > math.floor(self.val_cut)

    @property
    def is_val(self) -> Column:
        """Whether a row's week is a validation week."""
        return ~self.is_train & ~self.is_test

    @property
    def weeks(self) -> SplitWeeks:
        """The weeks in each split."""
        bounds = pairwise([-math.inf, self.train_cut, self.val_cut, math.inf])
        return SplitWeeks(
            *(
                [counts.week for counts in self.sizes if low < counts.week <= high]
                for low, high in bounds
            )
        )

    @property
    def set_name(self) -> Column:
        """The name of the split that contains a row's week."""
        train, val, test = SplitWeeks._fields
        return when(self.is_train, train).when(self.is_test, test).otherwise(val)

    def cut(self, df: DataFrame) -> Holdout:
        """Split panel rows into training, validation and test sets."""
        # The filters differ only in an array, so the three query plans can share generated code.
        return Holdout(
            *(
                df.filter(array_contains(week_array(weeks), col("week")))
                for weeks in self.weeks
            )
        )

    @property
    def train_rows(self) -> int:
        """The training row count after undersampling."""
        ratio = self.policy.negatives_per_positive
        return sum(
            counts.positives + counts.kept_negatives(ratio)
            for counts in self._train_sizes
        )

    @property
    def val_classes(self) -> tuple[int, int]:
        """The positive and negative row counts of the validation set."""
        val_weeks = set(self.weeks.val)
        val_counts = [counts for counts in self.sizes if counts.week in val_weeks]
        return sum(counts.positives for counts in val_counts), sum(
            counts.negatives for counts in val_counts
        )

    @property
    def _train_sizes(self) -> Sequence[WeekClassCounts]:
        return self.sizes[: len(self.weeks.train)]

    def thin(self, splits: Holdout, seed: int = SEED) -> Holdout:
        """Undersample the training set to the policy's class ratio."""
        return splits._replace(
            train=undersample(
                splits.train,
                self._train_sizes,
                self.policy.negatives_per_positive,
                seed,
            )
        )

    def apply(self, df: DataFrame, seed: int = SEED) -> Holdout:
        """Split the panel, then undersample the training set."""
        return self.thin(self.cut(df), seed)

    def weekly_report(self, splits: Holdout) -> DataFrame:
        """Report each week's split, panel class counts, negatives retained in `splits`, and both cutoffs."""
        retained = (
            splits.combined()
            .groupBy("week", "split")
            .agg(count_if(col("label") == 0).alias("negatives_kept"))
        )
        records = (counts._asdict() for counts in self.sizes)
        counts_df = create_small_table(
            retained.sparkSession,
            records,
            "week int, positives bigint, negatives bigint",
        )
        return counts_df.join(retained, "week").select(
            *("week", "split", "positives", "negatives", "negatives_kept"),
            lit(self.train_cut).alias("train_cut"),
            lit(self.val_cut).alias("val_cut"),
        )

    def balance_report(self, splits: Holdout) -> DataFrame:
        """Report each split's week range, class counts, and positive rate before and after undersampling."""
        positives = F.sum("positives")
        return (
            self.weekly_report(splits)
            .groupBy("split")
            .agg(
                F.min("week").alias("first_week"),
                F.max("week").alias("last_week"),
                *(
                    F.sum(name).alias(name)
                    for name in ("positives", "negatives", "negatives_kept")
                ),
                (positives / (positives + F.sum("negatives"))).alias("positive_share"),
                (positives / (positives + F.sum("negatives_kept"))).alias(
                    "kept_positive_share"
                ),
            )
        )
