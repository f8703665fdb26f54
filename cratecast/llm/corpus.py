"""Corpus table reader and DataFrame pre- and post-processing helpers shared by most operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    split,
    struct,
)

from cratecast.operators.joins import lookup_join
from cratecast.operators.sizes import source_bytes
from cratecast.sources.scratch import materialize

WHITE_SPACE = r"\x20\x09-\x0D"
# Spark does not create file splits smaller than this.
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_corpus(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<corpus_dir>/<table_name>.parquet` with all its columns."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, keeping its name. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit("")).alias(
        column_name
    )


def select_text_columns(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only `doc_id`, a non-null `text` and `extra_columns`, to avoid column name collisions."""
    return documents.select(
        col("doc_id").cast("long"), text_or_empty("text"), *extra_columns
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for its scan to use every core. Call before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if source_bytes(df) < num_cores * MIN_SPLIT_BYTES
        else df
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row.

    Catalyst may inline a regular column's expression into a downstream filter or lambda, where it would be evaluated
    once per array element. Generator output is never inlined.
    """
    return df.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def split_non_empty(text: Column, separators: str) -> Column:
    """Split text on the regex character class `separators` and drop empty tokens."""
    return array_remove(split(text, f"[{separators}]"), "")


def exclude_documents(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join documents against `rejected_df` on `doc_id`, keeping all columns. Rows with a null ID are kept."""
    keyed_df = documents.select("doc_id", struct("*").alias("row"))
    return lookup_join(
        keyed_df, materialize(rejected_df.select("doc_id")), ["doc_id"], "anti"
    ).select("row.*")
