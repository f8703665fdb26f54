"""Tests that ordered calculations return the same rows whether or not a group is split into slices."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id, when

from cratecast.operators.distributions import summarize_with_outliers, value_counts
from cratecast.operators.imputation import impute
from cratecast.operators.ordering import SLICE_COLUMN, OrderedGroups
from cratecast.operators.skew import partition_by_keys, find_skewed_groups
from cratecast.session import HEAVY_GROUP_ROWS
from tests.support import create_df, settings


def compute_expected_rows(rows):
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        group_rows = list(group)
        values = [None] * 3 + [value for *_, value in group_rows]
        for index, row in enumerate(group_rows):
            lag_values = values[index : index + 3][::-1]
            yield (
                *row,
                index + 1,
                sum(values[3 : index + 4]),
                sum(values[3:]),
                *lag_values,
            )


@search_settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    entries=st.lists(
        st.tuples(st.sampled_from([1, 1, 1, 2, 3, None]), st.integers(-9, 9)),
        max_size=120,
    ),
    limit=st.sampled_from([1, 10, 100_000]),
)
def test_row_numbers_running_sums_and_lags_match_reference(spark, entries, limit):
    rows = [(key, position, value) for position, (key, value) in enumerate(entries)]
    with settings(spark, {HEAVY_GROUP_ROWS: str(limit)}):
        groups = OrderedGroups.of(
            create_df(spark, rows, "key int, place int, value int"), ["key"], ["place"]
        )
    result = (
        groups.with_position("n")
        .with_running_sums(sum=col("value"))
        .with_previous("before", col("value"), 3)
    )
    assert {tuple(row) for row in result.rows.collect()} == set(
        compute_expected_rows(rows)
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 600,000 rows, a third of which share one key."""
    return spark.range(600_000).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    )


def test_only_skewed_group_is_split_into_small_slices(lopsided):
    slice_counts = (
        OrderedGroups.of(lopsided, ["key"], ["id"])
        .sliced.groupBy("key", SLICE_COLUMN)
        .count()
        .collect()
    )
    assert {row.key for row in slice_counts} == {0}
    assert max(row["count"] for row in slice_counts) < 50_000


def test_regular_keys_are_colocated_and_skewed_key_spans_partitions(lopsided):
    unskewed_df = lopsided.filter(col("key") > 0)
    assert find_skewed_groups(unskewed_df, ["key"]) is None
    result = partition_by_keys(lopsided.repartition(4), ["key"])
    partitions_per_key = dict(
        result.rows.select("key", spark_partition_id())
        .distinct()
        .groupBy("key")
        .count()
        .collect()
    )
    assert partitions_per_key == {0: 4} | dict.fromkeys(range(1, 5000), 1)
    assert result.rows.count() == lopsided.count()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("size", [1, 2, 5, 400])
def test_summary_statistics_match_numpy(spark, size):
    rng = random.Random(size)
    values = [
        rng.choice([0.0, 1.0, rng.gauss(0, 1), rng.expovariate(0.01)])
        for _ in range(size)
    ]
    df = create_df(spark, [(value,) for value in (*values, None)], "v double")
    stats = summarize_with_outliers(value_counts(df, ["v"])).first()
    q25, median, q75 = np.quantile(values, [0.25, 0.5, 0.75])
    assert (stats.n, stats.min, stats.max) == (size, min(values), max(values))
    assert (stats.mean, stats.q25, stats.median, stats.q75) == pytest.approx(
        (np.mean(values), q25, median, q75)
    )
    assert stats.std == (pytest.approx(np.std(values, ddof=1)) if size > 1 else None)
    assert stats.outliers == sum(
        not q25 - 1.5 * (q75 - q25) <= value <= q75 + 1.5 * (q75 - q25)
        for value in values
    )


def test_impute_uses_median_and_smallest_tied_mode(spark):
    rows = [(1.0, 10, "b", None), (4.0, 9, "B", None), (None, None, None, None)]
    imputed_df = impute(
        create_df(spark, rows, "a double, b int, c string, d double"),
        medians=["a", "d"],
        modes=["b", "c"],
    )
    assert [tuple(row) for row in imputed_df.collect()] == [
        *rows[:2],
        (2.5, 9, "B", None),
    ]
