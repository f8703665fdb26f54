"""Null imputation using a column's exact median or mode."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cratecast.operators.distributions import (
    summarize_numeric,
    top_k_values,
    value_counts,
)
from cratecast.sources.scratch import materialize


def impute_tables(
    tables: Sequence[DataFrame], medians: Sequence[str], modes: Sequence[str] = ()
) -> list[DataFrame]:
    """Impute nulls in the given columns, each of which must belong to one table. All-null columns stay null."""
    target_columns = [*medians, *modes]
    table_counts = (
        value_counts(table, [name for name in table.columns if name in target_columns])
        for table in tables
    )
    counts = materialize(reduce(DataFrame.union, table_counts))
    is_median = col("feature").isin(*medians)
    defaults = summarize_numeric(counts.filter(is_median)).selectExpr(
        "feature", "median AS number", "string(NULL) AS text"
    )
    if modes:
        defaults = defaults.union(
            top_k_values(counts.filter(~is_median)).select(*defaults.columns)
        )
    fill_values = {
        name: text if number is None else number
        for name, number, text in defaults.collect()
    }

    def fill_nulls(table: DataFrame) -> DataFrame:
        table_fill_values = {
            name: fill_values[name] for name in table.columns if name in fill_values
        }
        return table.fillna(table_fill_values) if table_fill_values else table

    return [fill_nulls(table) for table in tables]


def impute(
    df: DataFrame, medians: Sequence[str], modes: Sequence[str] = ()
) -> DataFrame:
    """Apply `impute_tables` to a single DataFrame."""
    return impute_tables([df], medians, modes)[0]
