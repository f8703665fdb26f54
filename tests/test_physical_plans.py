"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import datetime

import pytest

from cratecast.features.examples import ForecastData
from cratecast.session import BROADCAST_BYTES
from cratecast.sources.tables import read_inputs, read_table
from tests.support import get_physical_plan, settings

# One purchase on the first of each month, falling in weeks 1, 5, 9, 14, 18, 22, 27, 31, 35, 40, 44 and 48.
MONTHLY_ORDER_LINES = [
    (1, 1, month, datetime(2024, month, 1), 1.0, 1.0) for month in range(1, 13)
]

SINGLE_SHUFFLE_QUERIES = [
    "clean_purchases",
    "weekly_panel",
    "last_pair_features",
    "date_features",
    "customer_activity",
    "purchase_gaps",
]


def test_panel_test_set_is_not_shuffled_when_broadcast_is_disabled(spark, small_dir):
    data = ForecastData.of(*read_inputs(spark, small_dir), all_pairs=True)
    with settings(
        spark, {BROADCAST_BYTES: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        plan = get_physical_plan(data.examples().inputs.test)
    assert "Broadcast" not in plan
    assert (
        plan.index("Generate explode")
        < plan.index("Generate inline")
        < plan.index("Exchange")
    )


def get_scanned_partitions(plan):
    """Return the set of integers in each scan's partition filters."""
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", re.sub(r"#\d+", "", plan))
    return [set(map(int, re.findall(r"\d+", filter_expr))) for filter_expr in filters]
