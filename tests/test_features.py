"""Tests for the feature matrix, the encoder and point-in-time correctness (no leakage from the target week)."""

import math
from datetime import date, datetime
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cratecast.features.encoding import (
    MAX_LISTED_LEVELS,
    SMOOTHING_ROWS,
    FeatureEncoder,
    ScalingStats,
)
from cratecast.features.matrix import CATEGORICAL_FEATURES
from cratecast.functions.weeks import running_week
from cratecast.models.boosting import (
    BoostingSettings,
    TrainingData,
    fit_boosted_trees,
    with_probability,
)
from cratecast.operators.dimensions import NO_DIMENSIONS
from cratecast.operators.distributions import value_counts
from cratecast.plans import features
from cratecast.prepare.cell_panel import CellPanel
from cratecast.prepare.cleaning import clean_lines
from cratecast.sources.schemas import PURCHASES
from cratecast.sources.tables import read_table
from tests.support import assert_same_rows, create_df, records


def test_splits_are_written_without_partition_by_to_avoid_sort(
    spark, awkward_dir, tmp_path
):
    partition_by = DataFrameWriter.partitionBy
    with mock.patch.object(
        DataFrameWriter, "partitionBy", autospec=True, side_effect=partition_by
    ) as partition_by_spy:
        matrix_df = features.build_feature_matrix(
            spark, awkward_dir, str(tmp_path), date(2025, 1, 6)
        )
    assert not any(call.args[1:] for call in partition_by_spy.call_args_list)
    stored_df = spark.read.parquet(str(tmp_path / "2025-01-06" / "features/sets"))
    split_counts, stored_split_counts = (
        dict(df.groupBy("split").count().collect()) for df in (matrix_df, stored_df)
    )
    assert split_counts == stored_split_counts and set(split_counts) == {
        "train",
        "val",
        "test",
    }


@pytest.fixture
def encoder(spark):
    schema = "spread double, constant int, blank double, kind string, unknown string"
    train_df = create_df(
        spark,
        [
            (1.0, 5, None, "b", None),
            (2.0, 5, None, "a", None),
            (5.0, 5, None, None, None),
        ],
        schema,
    )
    return FeatureEncoder.fit(
        value_counts(train_df, train_df.columns),
        train_df.columns[:3],
        train_df.columns[3:],
    )


@pytest.fixture
def later_rows(spark):
    rows = [
        (9.0, 7, 3.0, "new", "x"),
        (None, None, None, None, None),
        (0.0, 5, None, "b", None),
    ]
    return create_df(
        spark,
        rows,
        "spread double, constant int, blank double, kind string, unknown string",
    )


def test_encoder_handles_edge_cases_before_and_after_reload(
    spark, encoder, later_rows, tmp_path
):
    encoder.save(str(tmp_path))
    for fitted_encoder in (encoder, FeatureEncoder.load(spark, str(tmp_path))):
        expected = [
            (2.0, 2.0, None, None, None),
            (0.25, 0.0, None, "a", None),
            (-0.25, 0.0, None, "b", None),
        ]
        assert list(map(tuple, fitted_encoder.encode(later_rows).collect())) == expected


def fit_zone_encoder(df):
    counts = NO_DIMENSIONS.value_counts(
        df, ["zone"], {"n": count("*"), "positives": F.sum("label")}
    )
    return FeatureEncoder.fit(counts, [], ["zone"])


def test_target_encoding_uses_smoothed_rate_and_global_rate_for_unseen_values(
    spark, tmp_path
):
    train_df = create_df(
        spark,
        [("a", 0)] * 5 + [("a", 1), ("b", 1), (None, 0)],
        "zone string, label int",
    )
    fit_zone_encoder(train_df).save(str(tmp_path))
    test_df = create_df(spark, [("a",), ("b",), (None,), ("new",)], "zone string")
    encoded_df = FeatureEncoder.load(spark, str(tmp_path)).with_vector(test_df)
    actual = {row.zone: row.features[0] for row in encoded_df.collect()}
    rate_a, rate_b = (
        (1 + SMOOTHING_ROWS / 4) / (row_count + SMOOTHING_ROWS) for row_count in (6, 1)
    )
    assert actual == pytest.approx(
        {"a": rate_a, "b": rate_b, None: rate_a, "new": 1 / 4}
    )


def test_model_learns_rare_levels_of_high_cardinality_feature(spark):
    # Zones 700 and above have half as many rows as the others, and only the even ones have positive labels.
    zone = col("id") % 800
    train_df = spark.range(16_000).filter((zone < 700) | (col("id") < 8000))
    train_df = train_df.select(
        zone.alias("zone"), ((zone >= 700) & (zone % 2 == 0)).cast("int").alias("label")
    )
    encoder = fit_zone_encoder(train_df)
    model, _ = fit_boosted_trees(
        TrainingData(encoder.with_vector(train_df), None), BoostingSettings(max_trees=2)
    )
    scored = with_probability(
        model, encoder.with_vector(spark.range(810).toDF("zone"))
    ).collect()
    assert sorted(row.zone for row in scored if row.probability > 0.5) == list(
        range(700, 800, 2)
    )


@given(st.floats(-1e9, 1e9), st.floats(0, 1e9), st.floats(0, 1))
def test_inverse_scaling_of_threshold_is_bit_exact(low, width, threshold):
    span = (low + width) - low or 1.0
    raw_threshold = ScalingStats(low, low, low + width).first_above(threshold)
    assert (
        (math.nextafter(raw_threshold, -math.inf) - low) / span
        <= threshold
        < (raw_threshold - low) / span
    )


def test_high_cardinality_category_is_encoded_exactly(spark):
    cardinality = 3 * MAX_LISTED_LEVELS
    encoder = FeatureEncoder.fit(
        value_counts(spark.range(cardinality).toDF("zone"), ["zone"]), [], ["zone"]
    )
    df = spark.range(cardinality + 10).withColumn("zone", col("id"))
    assert dict(encoder.encode(df).collect()) == {
        n: str(n) if n < cardinality else None for n in range(cardinality + 10)
    }


def test_panel_features_do_not_leak_current_or_future_weeks(spark, awkward_dir):
    lines_df = clean_lines(read_table(spark, awkward_dir, "purchases"), running_week)
    full_history_df = (
        CellPanel.of(lines_df).rows().filter(col("week") == 23).drop("items", "label")
    )
    point_in_time_df = CellPanel.of(lines_df.filter(col("week") < 23)).candidates()
    matched_df = point_in_time_df.join(
        full_history_df, ["customer_id", "product_id"], "left_semi"
    )
    assert matched_df.count() > 50
    assert matched_df.exceptAll(full_history_df).isEmpty()


def test_recency_and_frequency_features_match_hand_computed_values(spark):
    purchases = [
        (1, 1, 1, datetime(2024, 1, 2), 2.0, 1.0),
        (1, 1, 2, datetime(2024, 1, 30), 3.0, 1.0),
        (1, 1, 3, datetime(2024, 1, 31), 4.5, 1.0),
        (2, 2, 4, datetime(2024, 2, 6), 0.5, 1.0),
    ]
    panel = CellPanel.of(
        clean_lines(create_df(spark, purchases, PURCHASES), running_week),
        all_pairs=True,
    )
    assert panel.week_sizes == [(1, 1, 3), (5, 1, 3), (6, 1, 3)]
    assert panel.rows().count() == 12
    candidates_df = panel.candidates()
    expected = [
        (1, 1, 7, 0, 7.0, 1, 2, 2 / 6),
        (1, 2, 7, 0, None, 0, None, 0.0),
        (2, 1, 7, 0, None, 0, None, 0.0),
        (2, 2, 7, 0, 0.0, 1, 1, 1 / 6),
    ]
    assert_same_rows(
        records(candidates_df),
        [dict(zip(candidates_df.columns, row, strict=True)) for row in expected],
    )
