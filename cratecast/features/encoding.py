"""Imputation, scaling and categorical encoding, fitted on the value counts of the training rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    when,
)

from cratecast.functions.literals import array_literal
from cratecast.functions.numeric import coalesce_zero, safe_divide
from cratecast.operators.dimensions import Dimensions
from cratecast.operators.distributions import summarize_numeric, has_value, top_k_values
from cratecast.operators.joins import lookup_join
from cratecast.operators.ordering import OrderedGroups
from cratecast.session import run_in_parallel
from cratecast.sources import files
from cratecast.sources.tables import create_name_table, write_table

# A feature's most frequent levels are collected to the driver; the rest are looked up with a join.
MAX_LISTED_LEVELS = 500

# Target encoding prior weight, in rows: shrinks each level's purchase rate towards the overall rate.
SMOOTHING_ROWS = 20


class ScalingStats(NamedTuple):
    """Training median, min and max of a numeric feature; all None if it had no non-null values."""

    median: float | None
    min: float | None
    max: float | None

    def sql(self, name: str) -> str:
        """Return SQL that imputes nulls with the median and min-max scales the training range to [0, 1]."""
        if self.median is None:
            return "double(NULL)"
        median, low, span = (
            f"double('{value!r}')"
            for value in (self.median, self.min, self.max - self.min or 1.0)
        )
        return f"(coalesce(double(`{name}`), {median}) - {low}) / {span}"

    def first_above(self, threshold: float) -> float:
        """Bisect for the smallest raw value that `sql` scales above `threshold`, to full float precision."""
        span = self.max - self.min or 1.0
        low, high = (
            self.min + (threshold + step) * span + step * abs(self.min)
            for step in (-1, 1)
        )
        while low < (mid := (low + high) / 2) < high:
            low, high = (
                (low, mid) if (mid - self.min) / span > threshold else (mid, high)
            )
        return high


def rate_feature_name(category: str) -> str:
    """Return the name of the target-encoded feature for a categorical column."""
    return f"{category}_rate"


def _category_value_counts(counts: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Return the counts of non-null categorical levels, with each level as a string in `value`."""
    string_value = coalesce("text", col("number").cast("long").cast("string"))
    return counts.filter(col("feature").isin(*categorical) & has_value()).withColumn(
        "value", string_value
    )


def compute_scaling_parameters(counts: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Compute the null count (`imputed_rows`), median, min and max of each numeric feature."""
    counts = counts.filter(col("feature").isin(*numeric))
    null_counts = counts.filter(~has_value()).select("feature", col("n").alias("nulls"))
    return (
        create_name_table(counts.sparkSession, "feature", numeric)
        .join(null_counts, "feature", "left")
        .join(summarize_numeric(counts), "feature", "left")
        .select(
            "feature",
            coalesce_zero("nulls").alias("imputed_rows"),
            *ScalingStats._fields,
        )
    )


def vocabulary(counts: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Assign each level a one-hot `slot`, ordered by feature and value, and flag the levels used to impute nulls."""
    level_counts = _category_value_counts(counts, categorical)
    defaults = top_k_values(level_counts).select(
        "feature", col("value").alias("default")
    )
    with_feature_order = level_counts.withColumn(
        "place", array_position(array_literal(categorical, "string"), col("feature"))
    )
    indexed_df = (
        OrderedGroups.of(with_feature_order, [], ["place", "number", "text"])
        .with_position("position")
        .rows
    )
    # Safe to broadcast: there is only one default per feature.
    return indexed_df.join(broadcast(defaults), "feature").select(
        "feature",
        "value",
        col("n").alias("train_rows"),
        (col("value") == col("default")).alias("is_default"),
        (col("position") - 1).cast("int").alias("slot"),
    )


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted encoder that imputes and scales numeric features and target-encodes categorical ones.

    `levels` lists up to MAX_LISTED_LEVELS levels per categorical feature, most frequent first. `known` holds every
    level with its smoothed training purchase `rate`. Models use that rate, so each level has its own effect
    regardless of cardinality. Levels unseen in training fall back to the overall `base_rate`.
    """

    scales: dict[str, ScalingStats]
    levels: dict[str, list[str]]
    known: DataFrame
    default_rates: dict[str, float]
    base_rate: float

    @classmethod
    def fit(
        cls, counts: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
    ) -> FeatureEncoder:
        """Fit on training value counts, with row counts in `n` and, for target encoding, `positives`."""
        positives = col("positives") if "positives" in counts.columns else lit(0)
        (base_rate,) = counts.agg(safe_divide(F.sum(positives), F.sum("n"))).first()
        smoothed_rate = (positives + SMOOTHING_ROWS * base_rate) / (
            col("n") + SMOOTHING_ROWS
        )
        level_rates = _category_value_counts(counts, categorical).withColumn(
            "rate", smoothed_rate
        )
        numeric_stats, top_levels = run_in_parallel(
            counts.sparkSession,
            summarize_numeric(counts.filter(col("feature").isin(*numeric)))
            .select("feature", *ScalingStats._fields)
            .collect,
            top_k_values(level_rates, MAX_LISTED_LEVELS)
            .select("position", "feature", "value", "rate")
            .collect,
        )
        scales = {feature: ScalingStats(*stats) for feature, *stats in numeric_stats}
        return cls(
            {
                name: scales.get(name, ScalingStats(None, None, None))
                for name in numeric
            },
            {
                name: [row.value for row in sorted(top_levels) if row.feature == name]
                for name in categorical
            },
            level_rates.select("feature", "value", "rate"),
            {row.feature: row.rate for row in top_levels if row.position == 1},
            base_rate,
        )

    def save(self, path: str) -> None:
        """Save the encoder to a directory."""
        parameters = {
            "levels": self.levels,
            "default_rates": self.default_rates,
            "base_rate": self.base_rate,
        }
        scales = {name: scale._asdict() for name, scale in self.scales.items()}
        write_table(self.known, f"{path}/values.parquet")
        files.write_json(
            self.known.sparkSession,
            f"{path}/parameters.json",
            {"scales": scales, **parameters},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder written by `save`."""
        parameters = files.read_json(spark, f"{path}/parameters.json")
        scales = {
            name: ScalingStats(**scale)
            for name, scale in parameters.pop("scales").items()
        }
        level_rates = spark.read.schema(
            "feature string, value string, rate double"
        ).parquet(f"{path}/values.parquet")
        return cls(scales=scales, known=level_rates, **parameters)

    @property
    def feature_names(self) -> list[str]:
        """Feature names in `with_vector` order: numeric features, then target-encoded categorical features."""
        return [*self.scales, *map(rate_feature_name, self.levels)]

    @property
    def input_names(self) -> list[str]:
        """The columns that `with_model_inputs` adds, in the order of `feature_names`."""
        return [
            *(f"scaled_{name}" for name in self.scales),
            *map(rate_feature_name, self.levels),
        ]

    def scale_of(self, feature: str) -> ScalingStats:
        """Return the imputation and scaling statistics for one of `feature_names`. Rates are not rescaled."""
        return self.scales.get(feature, ScalingStats(self.base_rate, 0.0, 1.0))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns present in `df` with their encoded form.

        A numeric feature becomes `scaled_NAME`. A categorical feature becomes `level_NAME`: the active one-hot
        level, or null if the value was unseen in training.
        """
        input_columns = df.columns
        output_columns: list[Column | str] = [
            name for name in input_columns if name not in (*self.scales, *self.levels)
        ]
        output_columns += [
            expr(f"{scale.sql(name)} AS `scaled_{name}`")
            for name, scale in self.scales.items()
            if name in input_columns
        ]
        for name in [name for name in self.levels if name in input_columns]:
            if name in self._listed_levels:
                output_columns.append(self._listed_levels[name])
                continue
            level_lookup = (
                self.known.filter(col("feature") == name)
                .select("value", "value")
                .toDF("_value", f"level_{name}")
            )
            df = lookup_join(
                df.withColumn("_value", self._category(name)), level_lookup, ["_value"]
            )
            output_columns.append(f"level_{name}")
        return df.select(*output_columns)

    def coded(self, dimensions: Dimensions) -> Dimensions:
        """Materialize one target-encoded dimension table per join key, so fact rows need no string lookups."""
        return Dimensions.of(*map(self._with_rates, dimensions.tables)).merged()

    def with_model_inputs(self, df: DataFrame) -> DataFrame:
        """Add a non-null `scaled_NAME` for each numeric feature and `NAME_rate` for each categorical feature.

        Null categories are imputed with the mode. Rates already joined from `coded` tables are kept.
        """
        inputs = {
            f"scaled_{name}": expr(f"coalesce({scale.sql(name)}, 0)")
            for name, scale in self.scales.items()
        }
        for name in self.levels:
            inputs[rate_feature_name(name)] = coalesce(
                rate_feature_name(name),
                lit(self.default_rates.get(name, self.base_rate)),
            )
        return self._with_rates(df).withColumns(inputs)

    def assemble(self, inputs: DataFrame) -> DataFrame:
        """Assemble the `with_model_inputs` columns into a `features` vector and drop the scaled numeric columns."""
        metadata = {"ml_attr": {"num_attrs": len(self.input_names)}}
        features = array_to_vector(array(*self.input_names)).alias(
            "features", metadata=metadata
        )
        return inputs.select("*", features).drop(*self.input_names[: len(self.scales)])

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector to a DataFrame that has all the feature columns."""
        return self.assemble(self.with_model_inputs(df))

    def _with_rates(self, df: DataFrame) -> DataFrame:
        """Add a rate column for each categorical feature in `df` that does not already have one."""
        for name in self.levels:
            if name in df.columns and rate_feature_name(name) not in df.columns:
                rate_lookup = (
                    self.known.filter(col("feature") == name)
                    .select("value", "rate")
                    .toDF("_value", "_rate")
                )
                joined_df = lookup_join(
                    df.withColumn("_value", self._category(name)),
                    rate_lookup,
                    ["_value"],
                )
                df = joined_df.select(
                    *df.columns,
                    coalesce("_rate", lit(self.base_rate)).alias(
                        rate_feature_name(name)
                    ),
                )
        return df

    def _category(self, name: str) -> Column:
        """Cast a categorical column to string and impute nulls with the training mode."""
        return coalesce(col(name).cast("string"), *map(lit, self.levels[name][:1]))

    @cached_property
    def _listed_levels(self) -> dict[str, Column]:
        """`level_NAME` expressions for low-cardinality features, whose levels are all held on the driver."""
        categories = {
            name: self._category(name)
            for name, values in self.levels.items()
            if len(values) < MAX_LISTED_LEVELS
        }
        return {
            name: when(value.isin(self.levels[name]), value).alias(f"level_{name}")
            for name, value in categories.items()
        }
