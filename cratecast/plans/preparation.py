"""Purchase and outlet cleaning, and referential integrity checks."""

from pyspark.sql import DataFrame, SparkSession

from cratecast.prepare import cleaning, outlets
from cratecast.reports.activity import build_week_keys
from cratecast.reports.quality import audit_join
from cratecast.sources.tables import read_uploaded_file, read_table


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicate, incomplete and cancelled purchases, and add a week number to the remaining lines."""
    return cleaning.clean_lines(read_table(spark, data_dir, "purchases"))


def repeated_purchase_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase rows that cleaning would deduplicate, with their occurrence counts."""
    return cleaning.find_duplicate_rows(read_table(spark, data_dir, "purchases"))


def unify_purchase_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean dated and undated purchases and union them into one table with a week number on every line."""
    dated, undated = (
        cleaning.to_common_layout(
            cleaning.clean_lines(
                read_uploaded_file(spark, f"{data_dir}/{name}.parquet")
            )
        )
        for name in ("purchases", "undated_purchases")
    )
    return dated.union(undated)


def week_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each purchase date under the three week numbering schemes, which diverge at year boundaries."""
    return build_week_keys(read_table(spark, data_dir, "purchases"))


def outlet_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates, cluster outlets into zones by density, and drop incomplete outlets."""
    return outlets.build_zoned_outlets(
        outlets.impute_coordinates(read_table(spark, data_dir, "outlets"))
    )


def zone_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster only the outlets within the sales area, and report each zone's size and centre."""
    return outlets.summarize_zones(
        outlets.filter_to_sales_area(read_table(spark, data_dir, "outlets"))
    )


def outlet_radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of outlets within the clustering radius of each other."""
    return outlets.find_outlet_pairs_within_radius(
        read_table(spark, data_dir, "outlets")
    )


def dimension_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned lines and IDs that match no valid outlet or product, as well as duplicate join keys."""
    lines = clean_purchases(spark, data_dir)
    outlet_audit = audit_join(
        lines, read_table(spark, data_dir, "outlets"), "outlets", optional=["x", "y"]
    )
    return outlet_audit.union(
        audit_join(lines, read_table(spark, data_dir, "products"), "products")
    )
