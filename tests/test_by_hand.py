"""Tests for reports on small tables with hand-computed expected values."""

import math
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from cratecast.plans import evaluation, exploration, monitoring
from tests.support import write_tables

FIRST = date(2025, 1, 6)
SECOND = date(2025, 1, 13)
PRODUCTS = [
    (1, "Fizz", "soda", "s", "s", "can", 0.3),
    (2, "Pure", "water", "s", "s", "can", 1.0),
]
OUTLETS = [(1, 10, 1, "BAR", -16.0, -60.0, 2, 1), (2, 20, 1, "BAR", -16.0, -60.0, 2, 1)]
# (date, customer, product) -> (probability, purchased). Customer 9 purchased on both dates but has no predictions.
SCORED_PAIRS = {
    (FIRST, 1, 1): (0.9, True),
    (FIRST, 1, 2): (0.3, True),
    (FIRST, 2, 1): (0.6, False),
    (FIRST, 2, 2): (0.2, True),
    (FIRST, 3, 1): (0.1, False),
    (SECOND, 1, 1): (0.3, True),
    (SECOND, 1, 2): (0.29, True),
    (SECOND, 2, 1): (0.8, False),
}


@pytest.fixture(scope="module")
def lists_dir(tmp_path_factory):
    purchased_keys = [
        key for key, (_, purchased) in SCORED_PAIRS.items() if purchased
    ] + [(FIRST, 9, 1), (SECOND, 9, 1)]
    return write_tables(
        tmp_path_factory.mktemp("lists"),
        past_predictions=[
            (*key, 53, probability) for key, (probability, _) in SCORED_PAIRS.items()
        ],
        purchase_batches=[(*key, None, None, None, None) for key in purchased_keys * 2],
        outlets=OUTLETS,
        products=PRODUCTS,
    )


def test_adaptive_threshold_is_tuned_on_previous_week(spark, lists_dir, tmp_path):
    # Two of the first week's four purchased pairs score above 0.29, but only one scores above 0.30.
    assert sorted(
        evaluation.adaptive_threshold_lists(spark, lists_dir, str(tmp_path)).collect()
    ) == [
        (FIRST, 50, 2, 4, 1, 1 / 2, 1 / 4, False),
        (SECOND, 29, 2, 3, 1, 1 / 2, 1 / 3, False),
    ]
    (part_file,) = Path(tmp_path, "adaptive_lists", f"batch_date={SECOND}").glob(
        "part-*"
    )
    assert part_file.read_text().split() == [
        "customer_id,product_id,week,probability",
        "2,1,53,0.8",
        "1,1,53,0.3",
    ]
    low_floor_df = evaluation.adaptive_threshold_lists(
        spark, lists_dir, recall_floor=0.25
    )
    assert sorted(low_floor_df.select("threshold_pct", "floor_met").collect()) == [
        (50, True),
        (89, False),
    ]


def test_top_k_backtest_metrics_for_top_1_and_top_2(spark, lists_dir):
    policies = sorted(evaluation.top_k_policy_backtest(spark, lists_dir).collect())
    assert policies[:2] == [
        (FIRST, 1, 3, 4, 1, 1 / 3, 1 / 4, 2 / 7),
        (FIRST, 2, 5, 4, 3, 3 / 5, 3 / 4, 6 / 9),
    ]


def test_precision_histogram_bins_boundary_values(spark, lists_dir):
    bins = sorted(evaluation.precision_histogram(spark, lists_dir).collect())[:20]
    assert [row.customers for row in bins] == [1, *[0] * 9, 1, *[0] * 8, 1]
    assert bins[3][:4] == (FIRST, 4, pytest.approx(0.15), pytest.approx(0.2))


def test_segment_bias_reports_scores_and_purchase_rate_per_region(spark, lists_dir):
    report_df = evaluation.segment_bias_report(spark, lists_dir).filter(
        "attribute = 'region_id'"
    )
    assert {row.value: row[2:] for row in report_df.collect()} == {
        "10": (4, pytest.approx(1.79 / 4), 1 / 4, 1),
        "20": (3, pytest.approx(1.6 / 3), 2 / 3, 1 / 3),
        "Unknown": (1, 0.1, 0, 0),
    }


def test_weeks_end_on_monday_and_gaps_are_zero_filled(spark, tmp_path):
    timestamps = [
        datetime(2024, 1, 29, 23),
        datetime(2024, 1, 30),
        datetime(2024, 1, 30, 8),
        datetime(2024, 3, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        purchases=[(1, 1, 1, timestamp, 1.0, 1.0) for timestamp in timestamps * 2],
    )
    counts = sorted(exploration.calendar_counts(spark, data_dir).collect())
    assert [
        f"{grain} {period_end:%m-%d} {line_count}"
        for grain, period_end, line_count in counts
    ] == [
        *("day 01-29 1", "day 01-30 2", "day 03-01 1"),
        *("month 01-31 3", "month 02-29 0", "month 03-31 1"),
        *(
            "week 01-29 1",
            "week 02-05 2",
            "week 02-12 0",
            "week 02-19 0",
            "week 02-26 0",
            "week 03-04 1",
        ),
    ]


def test_categorical_drift_from_even_split_to_three_to_one(spark, tmp_path):
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=offset) for offset in range(15)]
    weekly_purchases = [
        (1, product, 0, monday, 1.0, 1.0) for product in (1, 2) for monday in mondays
    ]
    extra_purchases = [(1, 1, order, mondays[-1], 1.0, 1.0) for order in range(1, 5)]
    data_dir = write_tables(
        tmp_path, purchases=weekly_purchases + extra_purchases, products=PRODUCTS
    )
    # In the last two weeks, the observed counts per category are 6 and 2; the expected counts are 4 and 4.
    expected = (2, 0.25, math.erfc(math.sqrt(0.25 / 2)), False, 2, math.erfc(1))
    assert [
        row[1:] for row in monitoring.categorical_drift(spark, data_dir).collect()
    ] == [pytest.approx(expected)] * 2
