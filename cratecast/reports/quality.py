"""Data quality reports: column profiles, outlier screening, referential integrity and schema checks."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    concat,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)
from pyspark.sql.types import NumericType, StructType

from cratecast.features.matrix import ProcessedData
from cratecast.functions.numeric import coalesce_zero
from cratecast.operators.distributions import (
    QUARTILES,
    summarize_with_outliers,
    has_value,
    is_outlier,
    unpivot_values,
    value_counts,
)
from cratecast.sources import files
from cratecast.sources.schemas import TABLES
from cratecast.sources.scratch import materialize
from cratecast.sources.tables import create_name_table, create_small_table

# The relative rank error of approximate quantiles is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4_000


def _mask_non_numeric_values(df: DataFrame) -> DataFrame:
    """Replace non-null values in non-numeric columns with "", since profiling only needs their null counts."""
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    return df.withColumns(
        {name: when(col(name).isNotNull(), "") for name in non_numeric_cols}
    )


def _count_duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Return a single row with the number of duplicate rows, excluding first occurrences."""
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    duplicate_count = coalesce_zero(F.sum(col("_copies") - 1))
    return row_counts.groupBy(lit(table_name).alias("table_name")).agg(
        duplicate_count.alias("duplicate_rows")
    )


def _build_column_profiles(
    schemas: Mapping[str, StructType], counts: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Build column profiles from value counts whose features are named `<table>.<column>`."""
    duplicates_by_table = dict(duplicates.collect())
    column_metadata = create_small_table(
        counts.sparkSession,
        (
            {
                "feature": f"{table}.{field.name}",
                "table_name": table,
                "column_name": field.name,
                "data_type": field.dataType.simpleString(),
                "is_numeric": isinstance(field.dataType, NumericType),
                "duplicate_rows": duplicates_by_table.get(table, 0),
            }
            for table, schema in schemas.items()
            for field in schema
        ),
        """feature string, table_name string, column_name string, data_type string, is_numeric boolean,
        duplicate_rows bigint""",
    )
    row_and_null_counts = counts.groupBy("feature").agg(
        F.sum("n").alias("n_rows"), F.sum(when(~has_value(), col("n"))).alias("nulls")
    )
    return (
        column_metadata.join(row_and_null_counts, "feature", "left")
        .join(summarize_with_outliers(counts), "feature", "left")
        .select(
            "table_name",
            "column_name",
            "data_type",
            coalesce_zero("n_rows").alias("n_rows"),
            "duplicate_rows",
            coalesce_zero("nulls").alias("nulls"),
            *("mean", "std", "min", *QUARTILES, "max"),
            when(col("is_numeric"), coalesce_zero("outliers")).alias("outliers"),
        )
    )


def _prefix_features(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumn("feature", concat(lit(f"{table_name}."), "feature"))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each table's columns: data type, exact summary statistics, and row, duplicate, null and outlier counts."""
    counts = [
        _prefix_features(value_counts(_mask_non_numeric_values(df), df.columns), name)
        for name, df in tables.items()
    ]
    duplicates = [_count_duplicate_rows(df, name) for name, df in tables.items()]
    schemas = {name: df.schema for name, df in tables.items()}
    return _build_column_profiles(
        schemas,
        materialize(reduce(DataFrame.union, counts)),
        reduce(DataFrame.union, duplicates),
    )


def profile_processed(data: ProcessedData) -> DataFrame:
    """Profile the processed dataset like `profile_tables`, excluding row_no and without joining its attributes."""
    facts = data.panel.rows().drop("row_no", "order_id", "items")
    schema = data.rows().drop("row_no").schema
    counts = data.attributes.value_counts(_mask_non_numeric_values(facts), schema.names)
    # The ids determine the attributes and cells without a purchase are unique, so only purchases can be duplicates.
    duplicates = _count_duplicate_rows(facts.filter(col("label") == 1), "processed")
    return _build_column_profiles(
        {"processed": schema}, _prefix_features(counts, "processed"), duplicates
    ).drop("table_name")


def screen_outliers(dfs: Sequence[DataFrame]) -> DataFrame:
    """Return approximate quartiles for every input column, with an exact count of the outliers they imply."""
    values = reduce(DataFrame.union, (unpivot_values(df, df.columns) for df in dfs))
    approx_quartiles = percentile_approx(
        "number", list(QUARTILES.values()), SKETCH_ACCURACY
    )
    # percentile_approx depends on input order, so materialize it to report and filter on the same quartiles.
    summary = materialize(
        values.groupBy("feature").agg(
            count("number").alias("n"),
            F.min("number").alias("min"),
            *(
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ),
            F.max("number").alias("max"),
        )
    )
    outliers = values.join(broadcast(summary), "feature").filter(
        is_outlier(col("number"))
    )
    features_df = create_name_table(
        values.sparkSession, "feature", (name for df in dfs for name in df.columns)
    )
    return (
        features_df.join(summary, "feature", "left")
        .join(
            outliers.groupBy("feature").agg(count("*").alias("outliers")),
            "feature",
            "left",
        )
        .fillna(0, ["n", "outliers"])
        .withColumnRenamed("feature", "column_name")
    )


def audit_join(
    lines: DataFrame,
    dimension_df: DataFrame,
    dimension_name: str,
    optional: Sequence[str] = (),
) -> DataFrame:
    """Return one row of match statistics between the lines and a dimension table, joined on its first column.

    An id is usable if it has at least one dimension row with no nulls outside the `optional` columns.
    """
    join_key = dimension_df.columns[0]
    is_complete = reduce(
        Column.__and__,
        (col(column).isNotNull() for column in dimension_df.drop(*optional).columns),
    )
    dimension_ids = dimension_df.groupBy(join_key).agg(
        count("*").alias("listings"), bool_or(is_complete).alias("usable")
    )
    id_stats = dimension_ids.join(
        lines.groupBy(join_key).agg(count("*").alias("lines")), join_key, "full"
    ).fillna({"usable": False})
    is_usable = col("usable")
    return id_stats.agg(
        lit(dimension_name).alias("dimension"),
        count("listings").alias("listed_ids"),
        count_if(col("listings") > 1).alias("repeated_ids"),
        count_if(is_usable).alias("usable_ids"),
        count("lines").alias("line_ids"),
        count(when(~is_usable, col("lines"))).alias("unmatched_ids"),
        coalesce_zero(F.sum(when(is_usable, col("lines")))).alias("matched_lines"),
        coalesce_zero(F.sum(when(~is_usable, col("lines")))).alias("unmatched_lines"),
    )


def check_schema(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Return one row reporting whether a table's file exists, its row count and any schema mismatches."""
    path = f"{folder}/{table_name}.parquet"
    file_exists = files.exists(spark, path)
    df = spark.read.parquet(path) if file_exists else spark.range(0).select()
    expected_types = {field.name: field.dataType for field in TABLES[table_name]}
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    mismatches = {
        "missing_columns": [
            column for column in expected_types if column not in actual_types
        ],
        "mistyped_columns": [
            column
            for column, dtype in expected_types.items()
            if actual_types.get(column, dtype) != dtype
        ],
        "extra_columns": [
            column for column in actual_types if column not in expected_types
        ],
    }
    return df.agg(
        lit(table_name).alias("table_name"),
        lit(file_exists).alias("present"),
        count("*").alias("n_rows"),
        *(
            lit(",".join(columns)).alias(mismatch_type)
            for mismatch_type, columns in mismatches.items()
        ),
    )
