"""Outlet and product dimension attributes joined to every panel row."""

from pyspark.sql import DataFrame

from cratecast.operators.dimensions import Dimensions
from cratecast.operators.joins import require_unique
from cratecast.prepare.cleaning import clean_products
from cratecast.prepare.outlets import (
    clean_outlets,
    impute_coordinates,
    filter_to_sales_area,
    build_zoned_outlets,
)
from cratecast.session import run_in_parallel
from cratecast.sources.scratch import materialize

OUTLET_COLUMNS = ["customer_type", "y", "x", "num_deliver_per_week", "custom_zone"]
PRODUCT_COLUMNS = ["brand", "category", "sub_category", "segment", "package", "size"]


def build_outlet_attributes(
    outlets: DataFrame, zones: bool = True, sales_area_only: bool = False
) -> DataFrame:
    """Materialize one row per valid outlet, raising an error on duplicate IDs.

    Missing coordinates are imputed, unless `sales_area_only` filters those outlets out. Jobs that never read
    `custom_zone` can skip the clustering with `zones=False`.
    """
    located_outlets = (
        filter_to_sales_area(outlets)
        if sales_area_only
        else impute_coordinates(outlets)
    )
    valid_outlets = (
        build_zoned_outlets(located_outlets)
        if zones
        else clean_outlets(located_outlets)
    )
    attribute_cols = [name for name in OUTLET_COLUMNS if name in valid_outlets.columns]
    return require_unique(materialize(valid_outlets), "customer_id").select(
        "customer_id", *attribute_cols
    )


def build_product_attributes(products: DataFrame) -> DataFrame:
    """Materialize one row per valid product, raising an error on duplicate IDs."""
    return require_unique(materialize(clean_products(products)), "product_id").select(
        "product_id", *PRODUCT_COLUMNS
    )


def build_dimensions(
    outlets: DataFrame,
    products: DataFrame,
    zones: bool = True,
    sales_area_only: bool = False,
) -> Dimensions:
    """Build both dimension tables in parallel from the raw outlets and products."""
    tables = run_in_parallel(
        outlets.sparkSession,
        lambda: build_outlet_attributes(outlets, zones, sales_area_only),
        lambda: build_product_attributes(products),
    )
    return Dimensions.of(*tables)
