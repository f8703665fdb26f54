"""Parquet readers and writers, and conversion of small datasets between Python and Spark."""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DataType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cratecast.session import run_in_parallel
from cratecast.sources.schemas import PURCHASE_LAYOUTS, TABLES


class SchemaError(ValueError):
    """Raised when an input is missing required columns."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with its declared schema. Fails if the file is missing."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same folder."""
    return [read_table(spark, folder, name) for name in names]


def detect_purchase_layout(columns: Sequence[str]) -> str:
    """Detect from the column names whether purchases use the dated or undated layout."""
    if "purchase_date" in columns:
        return "dated"
    if "week" in columns:
        return "undated"
    raise SchemaError(
        f"purchases need a purchase_date or a week column, found {list(columns)}"
    )


def read_uploaded_file(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a user-uploaded file. If `schema` is omitted, read it as purchases and detect the layout.

    The file's columns are validated first, because Spark fills missing columns with nulls and cleaning would
    then silently drop every row. Columns that other tools write with different types, such as wider integers
    or nanosecond timestamps, are cast to the declared types.
    """
    actual_types = {
        field.name.lower(): field.dataType for field in spark.read.parquet(path).schema
    }
    schema = schema or PURCHASE_LAYOUTS[detect_purchase_layout(list(actual_types))]
    if missing := [name for name in schema.names if name not in actual_types]:
        raise SchemaError(f"{path} lacks the columns {missing}")
    mismatched_fields = [
        field for field in schema if actual_types[field.name] != field.dataType
    ]
    if not mismatched_fields:
        return spark.read.schema(schema).parquet(path)
    raw_df = spark.read.schema(
        StructType([StructField(name, actual_types[name]) for name in schema.names])
    ).parquet(path)
    return raw_df.withColumns(
        {
            field.name: _cast_to_declared_type(field, actual_types[field.name])
            for field in mismatched_fields
        }
    )


def _cast_to_declared_type(field: StructField, actual_type: DataType) -> Column:
    """Cast a column to its declared type. Spark has no nanosecond timestamp type and reads such values as longs."""
    if field.dataType == TimestampNTZType() and actual_type == LongType():
        return expr(
            f"timestampadd(MICROSECOND, `{field.name}` div 1000, TIMESTAMP_NTZ '1970-01-01')"
        )
    return col(field.name).cast(field.dataType)


def read_inputs(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the forecast inputs: purchases (in either layout), outlets and products."""
    schemas = {
        "purchases": None,
        "outlets": TABLES["outlets"],
        "products": TABLES["products"],
    }
    readers = (
        partial(read_uploaded_file, spark, f"{folder}/{name}.parquet", schema)
        for name, schema in schemas.items()
    )
    return run_in_parallel(spark, *readers)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting any existing output, and return the stored table."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def create_small_table(
    spark: SparkSession, records: Iterable[dict[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few Python records via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_name_table(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name, for left joins in reports that must include names with no data."""
    return create_small_table(
        spark, ({column: name} for name in names), f"{column} string"
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising rather than truncating if it exceeds `limit` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return collected
