"""Tests for density clustering, radius joins and connected components against reference results."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cratecast.operators.clustering import NOISE_LABEL, density_clusters
from cratecast.operators.components import connected_components
from cratecast.prepare.outlets import find_outlet_pairs_within_radius
from tests.support import create_df, settings

RADIUS, MIN_ROWS = 0.01, 10


def build_adjacency_matrix(points):
    x, y = np.array(points).T
    with np.errstate(over="ignore"):
        return np.sqrt((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2) <= RADIUS


def run_reference_dbscan(points):
    adjacency = build_adjacency_matrix(points)
    core_mask = adjacency.sum(axis=1) >= MIN_ROWS
    labels = np.full(len(points), NOISE_LABEL)
    for start in np.flatnonzero(core_mask):
        if labels[start] == NOISE_LABEL:
            cluster = labels.max() + 1
            frontier = np.arange(len(points)) == start
            while frontier.any():
                labels[frontier] = cluster
                frontier = adjacency[frontier & core_mask].any(axis=0) & (
                    labels == NOISE_LABEL
                )
    return {
        (*point, is_core, label)
        for point, is_core, label in zip(points, core_mask, labels, strict=True)
    }


def generate_blob(rng, x, y, spread, size):
    return [
        (x + rng.uniform(0, spread), y + rng.uniform(0, spread)) for _ in range(size)
    ]


def build_point_scenarios():
    rng = random.Random(3)
    left = generate_blob(rng, -60.0, -16.0, 0.001, 300)
    right = generate_blob(rng, -59.9885, -16.0, 0.001, 300)
    return {
        "towns": [
            p
            for _ in range(8)
            for p in generate_blob(
                rng, rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2), 0.07, 150
            )
        ],
        "dense_cells_just_apart": left + right,
        "dense_cells_linked_by_their_last_points": left
        + right
        + [(-59.9987, -15.9995), (-59.988701, -15.9995)],
        "border_between_two_zones": [(1.028, 0.0)] * 9
        + [(1.019, 0.0), (1.01, 0.0), (1.001, 0.0)]
        + [(0.992, 0.0)] * 9,
        "long_road": [(0.002 * n, 0.0003 * n) for n in rng.sample(range(1200), 1200)],
        "one_address": [(5.0, 5.0)] * 700 + generate_blob(rng, 4.98, 4.98, 0.04, 30),
        "exactly_on_the_radius": [(0.0, 0.0)] * 9 + [(0.01, 0.0), (0.0, -0.010000001)],
        "absurd_coordinates": [(1e300, 0.0)] * 10
        + [(-1e300, 1e18), (1e15, 0.0), (1e15, 0.005), (1.7e308, 0.0)],
    }


def create_outlets_df(spark, points):
    return create_df(
        spark,
        [(n, *point) for n, point in enumerate(points)],
        "customer_id bigint, x double, y double",
    )


@pytest.mark.parametrize("scene", build_point_scenarios())
def test_clusters_match_reference_dbscan(spark, scene):
    points = build_point_scenarios()[scene]
    actual = density_clusters(
        create_outlets_df(spark, points).repartition(5), "customer_id", RADIUS, MIN_ROWS
    ).collect()
    assert len(actual) == len(set(points))
    assert set(map(tuple, actual)) == run_reference_dbscan(points)


@pytest.mark.parametrize(
    "scene", ["towns", "one_address", "exactly_on_the_radius", "absurd_coordinates"]
)
def test_radius_join_matches_brute_force(spark, scene):
    points = build_point_scenarios()[scene]
    actual = (
        find_outlet_pairs_within_radius(create_outlets_df(spark, points))
        .toPandas()
        .sort_values(["customer_a", "customer_b"])
    )
    np.testing.assert_array_equal(
        actual[["customer_a", "customer_b"]],
        np.argwhere(np.triu(build_adjacency_matrix(points), 1)),
    )


def test_connected_components_merges_long_paths_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("cratecast.operators.components.EDGES_PER_TASK", 10)
    nodes_df = spark.range(3000).toDF("node")
    edges_df = nodes_df.where(col("node") % 1000 < 998).select(
        col("node").alias("a"), (col("node") + 1).alias("b")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        components_df = connected_components(nodes_df, edges_df.repartition(8, "a"))
    spans_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), count("*"))
        .drop("component")
    )
    expected_paths = {(start, start + 998, 999) for start in (0, 1000, 2000)}
    assert set(map(tuple, spans_df.collect())) == expected_paths | {
        (isolated_node, isolated_node, 1) for isolated_node in (999, 1999, 2999)
    }
