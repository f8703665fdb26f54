"""The processed dataset (the line panel with all attributes) and its feature matrix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, concat, lit

from cratecast.features.calendar import CALENDAR_COLUMNS, with_sampled_dates
from cratecast.features.encoding import FeatureEncoder
from cratecast.features.statistics import STATISTIC_COLUMNS, compute_training_statistics
from cratecast.functions.numeric import coalesce_zero
from cratecast.operators.dimensions import Dimensions
from cratecast.operators.imputation import impute_tables
from cratecast.operators.joins import complete_grid
from cratecast.prepare.attributes import build_dimensions
from cratecast.prepare.cleaning import with_purchase_date
from cratecast.prepare.holdout import TemporalSplit
from cratecast.prepare.line_panel import HISTORY_COLUMNS, LinePanel
from cratecast.session import run_in_parallel
from cratecast.sources.schemas import PAIR
from cratecast.sources.scratch import materialize

TEXT_FEATURES = [
    "customer_type",
    "brand",
    "category",
    "sub_category",
    "segment",
    "package",
]
NUMERIC_FEATURES = [
    "y",
    "x",
    "num_deliver_per_week",
    *HISTORY_COLUMNS,
    "size",
    *STATISTIC_COLUMNS,
]
CATEGORICAL_FEATURES = ["custom_zone", *TEXT_FEATURES, "week"]

# For candidates, these attributes are imputed with the median and all others with the mode.
NUMERIC_ATTRIBUTES = ("y", "x", "size")


@dataclass(frozen=True)
class ProcessedData:
    """A line panel and its dimension attributes, kept separate so that most processing runs on narrow rows."""

    panel: LinePanel
    attributes: Dimensions

    @classmethod
    def of(
        cls,
        purchases: DataFrame,
        outlets: DataFrame,
        products: DataFrame,
        zones: bool = True,
    ) -> ProcessedData:
        """Build from the three raw inputs. Fails if duplicate outlet or product ids remain after cleaning."""
        panel, attributes = run_in_parallel(
            purchases.sparkSession,
            lambda: LinePanel.of(purchases).stored(),
            lambda: build_dimensions(outlets, products, zones),
        )
        return cls(replace(panel, lines=with_purchase_date(panel.lines)), attributes)

    @cached_property
    def split(self) -> TemporalSplit:
        """The weekly job's temporal split into training, validation and test weeks."""
        return TemporalSplit(self.panel.week_sizes)

    @cached_property
    def statistics(self) -> Dimensions:
        """Customer and product statistics over the training weeks."""
        return compute_training_statistics(self.panel.lines.filter(self.split.is_train))

    def rows(self) -> DataFrame:
        """Return the labelled dataset."""
        return self.panel.rows(self.attributes).drop("order_id", "items")

    def train_counts(self, features: Sequence[str]) -> DataFrame:
        """Compute value counts for the given features over all training rows."""
        needs_statistics = set(features) & set(STATISTIC_COLUMNS)
        dimensions = (
            self.attributes + self.statistics if needs_statistics else self.attributes
        )
        return dimensions.value_counts(
            with_sampled_dates(self.panel.rows()).filter(self.split.is_train), features
        )

    def encoded_rows(self, encoder: FeatureEncoder) -> DataFrame:
        """Return all rows with their `split` and encoded features. Each customer and product is encoded once."""
        dimensions = self.attributes + self.statistics

        def encode_dimension(key: str) -> DataFrame:
            return materialize(
                encoder.encode(
                    dimensions.attach(self.panel.pairs.select(key).distinct())
                )
            )

        tables = run_in_parallel(
            self.panel.lines.sparkSession,
            *(partial(encode_dimension, key) for key in PAIR),
        )
        encoded_dimensions = Dimensions.of(*tables)
        features_df = with_sampled_dates(self.panel.rows(encoded_dimensions)).select(
            *PAIR,
            "row_no",
            "label",
            *encoded_dimensions.columns,
            *HISTORY_COLUMNS,
            "week",
            *CALENDAR_COLUMNS,
        )
        return encoder.encode(features_df.withColumn("split", self.split.set_name))

    def candidates(self, with_statistics: bool = False) -> DataFrame:
        """Cross join customers and products for the week after the latest one, adding recent purchase history.

        Missing attributes are imputed. Every customer has the same number of candidates, as does every product,
        so the fill values are computed on the two dimension tables rather than on the cross join.
        """

        def build_dimension(key: str) -> DataFrame:
            return materialize(
                self.attributes.attach(self.panel.pairs.select(key).distinct())
            )

        *dimension_tables, statistics = run_in_parallel(
            self.panel.lines.sparkSession,
            *(partial(build_dimension, key) for key in PAIR),
            lambda: self.statistics if with_statistics else Dimensions(),
        )
        mode_columns = [
            name for name in self.attributes.columns if name not in NUMERIC_ATTRIBUTES
        ]
        customers, products = impute_tables(
            dimension_tables, medians=NUMERIC_ATTRIBUTES, modes=mode_columns
        )
        latest_features = self.panel.last_features().select(
            *PAIR, "last_items_last_week", "recent_lag_mean"
        )
        return complete_grid(
            statistics.attach(customers), statistics.attach(products), latest_features
        ).select(
            *PAIR,
            lit(max(self.panel.weeks, default=0) + 1).alias("week"),
            coalesce_zero("last_items_last_week").alias("items_last_week"),
            coalesce_zero("recent_lag_mean").alias("items_roll4_mean"),
            *(self.attributes + statistics).columns,
        )


def with_active_one_hot_features(encoded_df: DataFrame) -> DataFrame:
    """Replace the level columns with arrays of the active one-hot features, formatted as 'column=value'."""

    def build_indicators(categories: Sequence[str]) -> Column:
        entries = (
            coalesce(concat(lit(f"{name}="), f"level_{name}"), lit(""))
            for name in categories
        )
        return array_remove(array(*entries), "")

    return encoded_df.select(
        *(*PAIR, "row_no", "split", "label"),
        *(f"scaled_{name}" for name in NUMERIC_FEATURES),
        build_indicators(CATEGORICAL_FEATURES).alias("indicators"),
        build_indicators(CALENDAR_COLUMNS).alias("date_indicators"),
    )
