"""Tests for column functions against values computed by hand or with the standard library."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from cratecast.functions.draws import uniform_draw
from cratecast.functions.numeric import safe_divide, round_half_even
from cratecast.functions.weeks import (
    calendar_week,
    iso_year_week,
    running_week,
    seconds_between,
)
from tests.support import create_df


def evaluate_expressions(spark, rows, schema, *expressions):
    return [
        tuple(row)
        for row in create_df(spark, rows, schema).select(*expressions).collect()
    ]


def test_week_keys_at_year_boundaries(spark):
    expected = {
        datetime(2023, 12, 24): (51, -1, 202351),
        datetime(2023, 12, 31, 23, 59): (52, 0, 202352),
        datetime(2024, 1, 1): (1, 1, 202401),
        datetime(2024, 12, 29): (52, 52, 202452),
        datetime(2024, 12, 29, 0, 1): (53, 52, 202452),
        datetime(2024, 12, 30): (53, 53, 202501),
        datetime(2025, 1, 6): (53, 54, 202502),
    }
    week_exprs = (
        week_fn(col("t")) for week_fn in (calendar_week, running_week, iso_year_week)
    )
    assert evaluate_expressions(
        spark, [(timestamp,) for timestamp in expected], "t timestamp_ntz", *week_exprs
    ) == list(expected.values())


def test_seconds_between_ignores_dst_transitions(spark):
    # Daylight saving time starts on this night in the session time zone, skipping from 00:00 to 01:00.
    timestamps = [(datetime(2024, 9, 7, 23), datetime(2024, 9, 8, 0, 30, 0, 250_000))]
    elapsed_seconds = seconds_between(col("a"), col("b")).cast("double")
    assert evaluate_expressions(
        spark, timestamps, "a timestamp_ntz, b timestamp_ntz", elapsed_seconds
    ) == [(5400.25,)]


def test_round_half_even_treats_near_halves_as_ties(spark):
    cases = {
        2.675: 2.68,
        2.665: 2.66,
        2.665 + 5e-10: 2.66,
        2.665 + 5e-9: 2.67,
        -0.125: -0.12,
        1.005: 1.0,
        7.0: 7.0,
    }
    actual = evaluate_expressions(
        spark, [(value,) for value in cases], "v double", round_half_even(col("v"), 2)
    )
    assert [value for (value,) in actual] == list(cases.values())


def test_safe_divide_returns_zero_for_zero_denominator_or_null_numerator(spark):
    assert evaluate_expressions(
        spark, [(1, 4), (1, 0), (None, 2)], "a int, b int", safe_divide("a", "b")
    ) == [(0.25,), (0.0,), (0.0,)]


def test_draws_are_uniform_and_independent(spark):
    draws_df = spark.range(100_000).select(
        uniform_draw("one", "id").alias("a"),
        uniform_draw("two", "id").alias("b"),
        uniform_draw("one", "id", seed=1).alias("c"),
    )
    low, high, mean = draws_df.agg(F.min("a"), F.max("a"), avg("a")).first()
    correlations = draws_df.agg(corr("a", "b"), corr("a", "c")).first()
    assert 0 <= low < high < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert list(correlations) == pytest.approx([0, 0], abs=0.015)
