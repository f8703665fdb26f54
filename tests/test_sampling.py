"""Tests that random sampling meets exact quotas and is uniform and reproducible."""

import math
from collections import Counter
from datetime import date
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import cbrt, col, lit, pmod, substring

from cratecast.operators import sampling
from cratecast.operators.sampling import StratumQuota, downsample_strata
from cratecast.plans import features, panels
from cratecast.prepare.holdout import Holdout, WeekClassCounts, week_quantile
from cratecast.sources import runs
from cratecast.sources.runs import RunFolder
from tests.support import get_physical_plan, records, settings

QUOTAS = {
    0: StratumQuota(0, 5000),
    1: StratumQuota(1, 5000),
    2: StratumQuota(1234, 5000),
    3: StratumQuota(4999, 5000),
    4: StratumQuota(5000, 5000),
}


def collect_stratified_sample(spark, num_partitions, seed=42):
    df = spark.range(-10, 25_000, numPartitions=num_partitions).withColumn(
        "week", pmod("id", lit(5)).cast("int")
    )
    return set(
        map(
            tuple,
            downsample_strata(
                df, col("id") >= 0, "week", ["id"], QUOTAS, seed
            ).collect(),
        )
    )


def test_quotas_are_met_exactly_regardless_of_partitioning(spark):
    sample = collect_stratified_sample(spark, 3)
    assert Counter(week for _, week in sample) == {
        week: quota.keep + 2 for week, quota in QUOTAS.items()
    }
    assert collect_stratified_sample(spark, 11) == sample
    assert collect_stratified_sample(spark, 3, seed=1) != sample


def test_sampling_band_is_widened_when_too_narrow(spark, monkeypatch):
    expected = collect_stratified_sample(spark, 3)
    monkeypatch.setattr(sampling, "BAND_DEVIATIONS", 0.001)
    assert collect_stratified_sample(spark, 3) == expected


def test_raises_when_quota_exceeds_row_count(spark):
    df = spark.range(3).withColumn("week", lit(1))
    with pytest.raises(ValueError, match="fewer distinct rows"):
        downsample_strata(df, lit(True), "week", ["id"], {1: StratumQuota(5, 10)})


@pytest.mark.parametrize("share", [0.0, 0.3, 0.7, 0.8, 0.85, 0.9, 1.0])
def test_week_quantile_matches_numpy(share):
    weekly_counts = [
        WeekClassCounts(1, 2, 1),
        WeekClassCounts(4, 1, 0),
        WeekClassCounts(5, 1, 3),
        WeekClassCounts(53, 1, 1),
    ]
    weeks = [
        counts.week
        for counts in weekly_counts
        for _ in range(counts.positives + counts.negatives)
    ]
    assert week_quantile(weekly_counts, share) == pytest.approx(
        np.quantile(weeks, share)
    )


def test_stored_holdout_splits_are_disjoint_shuffled_and_reproducible(
    spark, small_dir, tmp_path
):
    run = RunFolder(str(tmp_path), date(2025, 1, 6))

    def write_and_read_splits():
        panels.temporal_holdout(spark, small_dir, run.root, run.run_date)
        splits = Holdout.read(spark, run / runs.HOLDOUT)
        part_col = substring("_metadata.file_name", 1, 10).alias("part")
        collected_splits = (
            df.select(part_col, "week", "customer_id", "row_no").collect()
            for df in splits
        )
        return [sorted(rows, key=lambda row: row.part) for rows in collected_splits]

    train, val, test = first_result = write_and_read_splits()
    assert (
        max(row.week for row in train)
        < min(row.week for row in val)
        <= max(row.week for row in val)
    )
    assert max(row.week for row in val) < min(row.week for row in test)
    assert (
        len({row.week for row in train[:100]}) > 20
        and len({row.customer_id for row in train[:100]}) > 10
    )
    assert write_and_read_splits() == first_result


def test_sampling_prefilter_is_pushed_below_feature_computation(spark):
    df = spark.range(5000).select("id", (col("id") % 2).cast("int").alias("week"))
    features_df = df.withColumn("feature", cbrt("id"))
    quotas = {0: StratumQuota(20, 2500), 1: StratumQuota(0, 2500)}
    with mock.patch.object(
        sampling, "materialize", wraps=sampling.materialize
    ) as materialize_spy:
        assert (
            downsample_strata(
                features_df, col("id") >= 0, "week", ["id"], quotas
            ).count()
            == 20
        )
    plan = get_physical_plan(materialize_spy.call_args.args[0])
    assert "xxhash64" in plan[plan.index("CBRT") :]
