"""Exact statistics computed from value counts.

Spark's exact `percentile` and `mode` collect all distinct values of a column in one task. Counting values
first and ranking the counts across tasks gives the same results at any scale.

A value-count table has the columns `feature`, `number` (for numeric features), `text` (for the others) and
one or more weights, by default `n`. The row in which both values are null holds the feature's null count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, when
from pyspark.sql.types import NumericType

from cratecast.functions.numeric import coalesce_zero
from cratecast.operators.ordering import OrderedGroups, top_k

VALUE_KEY = ["feature", "number", "text"]
QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}
OUTLIER_IQR_MULTIPLIER = 1.5


def unpivot_values(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into (feature, number, text) rows, retaining `id_columns`."""

    def build_struct_sql(name: str) -> str:
        is_numeric = isinstance(df.schema[name].dataType, NumericType)
        number, text = (f"`{name}`", "NULL") if is_numeric else ("NULL", f"`{name}`")
        return f"struct('{name}' AS feature, double({number}) AS number, string({text}) AS text)"

    return df.select(
        *id_columns,
        F.expr(f"inline(array({', '.join(map(build_struct_sql, columns))}))"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the values of several columns in one pass."""
    return unpivot_values(df, columns).groupBy(*VALUE_KEY).agg(count("*").alias("n"))


def has_value() -> Column:
    """Return a predicate that excludes the null-count rows of a value-count table."""
    return col("number").isNotNull() | col("text").isNotNull()


def top_k_values(counts: DataFrame, k: int = 1) -> DataFrame:
    """Return each feature's `k` most frequent values with their `position`; ties go to the smaller value."""
    return top_k(
        counts.filter(has_value()), ["feature"], [desc("n"), "number", "text"], k
    )


def summarize_numeric(counts: DataFrame) -> DataFrame:
    """Compute n, mean, sample std, min, interpolated quartiles and max per numeric feature with non-null values."""
    value, weight = col("number"), col("n")
    ordered = OrderedGroups.of(
        counts.filter(value.isNotNull()), ["feature"], ["number"]
    )
    cumulative = ordered.with_running_sums(upto=weight, mass=value * weight).rows

    def build_quantile_sql(quantile: float) -> str:
        rank = f"(upto_total - 1) * {quantile}D"
        lower, upper = (
            f"min(if(upto > {round_fn}({rank}), number, NULL))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"max({rank} - floor({rank}))"
        return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    stat_exprs = {
        "n": "max(upto_total)",
        "mean": "max(mass_total / upto_total)",
        "std": "sqrt(try_divide(sum(n * pow(number - mass_total / upto_total, 2)), max(upto_total) - 1))",
        "min": "min(number)",
        **{name: build_quantile_sql(quantile) for name, quantile in QUARTILES.items()},
        "max": "max(number)",
    }
    return cumulative.groupBy("feature").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in stat_exprs.items())
    )


def is_outlier(value: Column) -> Column:
    """Check whether a value is more than 1.5 interquartile ranges below the row's q25 or above its q75."""
    margin = OUTLIER_IQR_MULTIPLIER * (col("q75") - col("q25"))
    return (value < col("q25") - margin) | (value > col("q75") + margin)


def summarize_with_outliers(counts: DataFrame) -> DataFrame:
    """Add an outlier count to `summarize_numeric`. The summary has one row per feature, so it is broadcast."""
    summary = summarize_numeric(counts)
    return (
        counts.withColumnRenamed("n", "weight")
        .join(broadcast(summary), "feature")
        .groupBy(*summary.columns)
        .agg(
            coalesce_zero(F.sum(when(is_outlier(col("number")), col("weight")))).alias(
                "outliers"
            )
        )
    )
