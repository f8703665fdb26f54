"""Outlet cleaning and density-based clustering into geographic zones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from cratecast.operators.clustering import density_clusters
from cratecast.operators.imputation import impute
from cratecast.operators.joins import lookup_join
from cratecast.operators.proximity import radius_join

# A location is a core point of a zone if at least ZONE_MIN_OUTLETS outlets lie within ZONE_RADIUS degrees.
ZONE_RADIUS = 0.01
ZONE_MIN_OUTLETS = 10

# The sales area lies west of this longitude; other values are swapped or blank coordinates.
MAX_LONGITUDE = -50


def impute_coordinates(outlets: DataFrame) -> DataFrame:
    """Fill missing coordinates with the column median."""
    return impute(outlets, medians=["x", "y"])


def filter_to_sales_area(outlets: DataFrame) -> DataFrame:
    """Keep outlets with non-null coordinates west of `MAX_LONGITUDE`."""
    return outlets.filter((col("x") < MAX_LONGITUDE) & col("y").isNotNull())


def clean_outlets(outlets: DataFrame) -> DataFrame:
    """Drop rows containing nulls and deduplicate."""
    return outlets.dropna().distinct()


def with_zones(
    outlets: DataFrame, radius: float = ZONE_RADIUS, min_outlets: int = ZONE_MIN_OUTLETS
) -> DataFrame:
    """Add `custom_zone` (-1 for noise points) and `is_core`. All outlets must have coordinates."""
    clusters = density_clusters(outlets, "customer_id", radius, min_outlets)
    zoned = lookup_join(
        outlets, clusters.withColumnRenamed("cluster", "custom_zone"), ["x", "y"]
    )
    return zoned.select(*outlets.columns, "custom_zone", "is_core")


def build_zoned_outlets(outlets: DataFrame) -> DataFrame:
    """Return cleaned outlets with their zone. Duplicates and incomplete rows still count towards density."""
    return clean_outlets(with_zones(outlets).drop("is_core"))


def summarize_zones(outlets: DataFrame) -> DataFrame:
    """Compute the size and centroid of each zone."""
    return (
        with_zones(outlets)
        .groupBy("custom_zone")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("customer_id").alias("customers"),
            count_if("is_core").alias("core_rows"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
        )
    )


def find_outlet_pairs_within_radius(
    outlets: DataFrame, radius: float = ZONE_RADIUS
) -> DataFrame:
    """Return each unordered pair of distinct customers within `radius`, with the smaller ID first."""
    points = outlets.select("customer_id", "x", "y").dropna().distinct()
    left_id = col("a.customer_id")
    right_id = col("b.customer_id")
    pairs = radius_join(points, points, radius).filter(left_id < right_id)
    return pairs.select(
        left_id.alias("customer_a"), right_id.alias("customer_b"), "distance"
    )
