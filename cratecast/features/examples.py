"""Leakage-free model examples: panel cells with attributes and training statistics, split by time and encoded."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count

from cratecast.features.calendar import CALENDAR_COLUMNS, with_week_calendar
from cratecast.features.encoding import FeatureEncoder
from cratecast.features.matrix import NUMERIC_FEATURES, TEXT_FEATURES
from cratecast.features.statistics import compute_training_statistics
from cratecast.functions.weeks import running_week
from cratecast.operators.dimensions import Dimensions
from cratecast.prepare.attributes import build_dimensions
from cratecast.prepare.cell_panel import CELL_KEY, PURCHASE_PATTERN_COLUMNS, CellPanel
from cratecast.prepare.cleaning import clean_lines, with_purchase_date
from cratecast.prepare.holdout import (
    WEEKLY_POLICY,
    Holdout,
    HoldoutPolicy,
    TemporalSplit,
)
from cratecast.session import run_in_parallel
from cratecast.sources.scratch import materialize

# `week` is excluded because the model only ever scores weeks unseen in training.
MODEL_NUMERIC_FEATURES = [
    *NUMERIC_FEATURES,
    *PURCHASE_PATTERN_COLUMNS,
    *CALENDAR_COLUMNS,
]
MODEL_CATEGORICAL_FEATURES = ["custom_zone", *TEXT_FEATURES]


@dataclass(frozen=True)
class ForecastData:
    """Cleaned purchase lines by running week, with their cell panel, dimension attributes and holdout policy."""

    lines: DataFrame
    panel: CellPanel
    attributes: Dimensions
    policy: HoldoutPolicy = WEEKLY_POLICY

    @classmethod
    def of(
        cls,
        purchases: DataFrame,
        outlets: DataFrame,
        products: DataFrame,
        policy: HoldoutPolicy = WEEKLY_POLICY,
        all_pairs: bool = False,
        sales_area_only: bool = False,
    ) -> ForecastData:
        """Build from the three raw inputs. Fails if duplicate outlet or product ids remain after cleaning."""

        def build_lines_and_panel() -> tuple[DataFrame, CellPanel]:
            lines = materialize(
                with_purchase_date(clean_lines(purchases, running_week)).drop(
                    "order_id", "payment"
                )
            )
            return lines, CellPanel.of(lines, all_pairs)

        (lines, panel), attributes = run_in_parallel(
            purchases.sparkSession,
            build_lines_and_panel,
            lambda: build_dimensions(
                outlets, products, sales_area_only=sales_area_only
            ),
        )
        return cls(lines, panel, attributes, policy)

    @cached_property
    def split(self) -> TemporalSplit:
        """The temporal split into training, validation and test weeks."""
        return TemporalSplit(self.panel.week_sizes, self.policy)

    def holdout(self) -> Holdout:
        """Return the cells of each split without the `items` column, with training negatives downsampled."""
        return self.split.thin(
            self.panel.sets(self.split).map(lambda cells: cells.drop("items"))
        )

    def statistics(self) -> Dimensions:
        """Compute customer and product statistics over the training weeks."""
        return compute_training_statistics(self.lines.filter(self.split.is_train))

    def examples(self) -> EncodedExamples:
        """Build the encoded training, validation and test sets.

        Downsampling materializes the training cells. The much larger validation and test sets are joined to their
        attributes per pair, before being expanded into cells, and are never materialized or shuffled.
        """
        if not self.split.sizes:
            raise ValueError("there are no clean purchase lines to learn from")
        spark = self.lines.sparkSession
        train_df, statistics = run_in_parallel(
            spark, lambda: self.holdout().train, self.statistics
        )
        encoder, encoded_dimensions = _fit_encoder(
            train_df, self.attributes + statistics
        )
        cells = self.panel.sets(self.split, encoded_dimensions)._replace(
            train=encoded_dimensions.attach(train_df)
        )
        return EncodedExamples(
            _build_model_inputs(cells, encoder), self.split, encoder, statistics
        )


@dataclass(frozen=True)
class EncodedExamples:
    """Encoded cells (key, `label` and one column per feature), with the encoder and statistics to encode new ones."""

    inputs: Holdout
    split: TemporalSplit
    encoder: FeatureEncoder
    statistics: Dimensions

    @classmethod
    def encode(
        cls, cells: Holdout, data: ForecastData, statistics: Dimensions
    ) -> EncodedExamples:
        """Fit the encoder on the training cells and apply it to all three splits."""
        encoder, encoded_dimensions = _fit_encoder(
            cells.train, data.attributes + statistics
        )
        return cls(
            _build_model_inputs(cells.map(encoded_dimensions.attach), encoder),
            data.split,
            encoder,
            statistics,
        )

    @cached_property
    def sets(self) -> Holdout:
        """The model-ready splits, with the cell key, `label` and `features` vector."""
        return self.inputs.map(
            lambda df: self.encoder.assemble(df).select(*CELL_KEY, "label", "features")
        )

    @cached_property
    def listed(self) -> Holdout:
        """Like `sets`, with `features` as an array, which saves two conversions per row in binning and counting."""
        features = (
            array(*self.encoder.input_names).cast("array<double>").alias("features")
        )
        return self.inputs.map(lambda df: df.select(*CELL_KEY, "label", features))


def _fit_encoder(
    train_df: DataFrame, dimensions: Dimensions
) -> tuple[FeatureEncoder, Dimensions]:
    """Fit an encoder on the training cells and return it with the target-encoded dimensions."""
    aggregations = {"n": count("*"), "positives": F.sum("label")}
    counts = dimensions.value_counts(
        with_week_calendar(train_df),
        [*MODEL_NUMERIC_FEATURES, *MODEL_CATEGORICAL_FEATURES],
        aggregations,
    )
    encoder = FeatureEncoder.fit(
        counts, MODEL_NUMERIC_FEATURES, MODEL_CATEGORICAL_FEATURES
    )
    return encoder, encoder.coded(dimensions)


def _build_model_inputs(enriched_cells: Holdout, encoder: FeatureEncoder) -> Holdout:
    encoded_cells = enriched_cells.map(with_week_calendar).map(
        encoder.with_model_inputs
    )
    return encoded_cells.map(
        lambda df: df.select(*CELL_KEY, "label", *encoder.input_names)
    )
