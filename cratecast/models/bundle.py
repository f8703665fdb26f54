"""The model bundle: all artifacts required for scoring, stored in one folder."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession

from cratecast.features.calendar import with_week_calendar
from cratecast.features.encoding import FeatureEncoder
from cratecast.features.examples import ForecastData
from cratecast.features.statistics import load_statistics, save_statistics
from cratecast.models.boosting import with_probability
from cratecast.operators.dimensions import Dimensions
from cratecast.operators.metrics import with_prediction
from cratecast.session import run_in_parallel
from cratecast.sources import files, runs
from cratecast.sources.runs import RunFolder


@dataclass(frozen=True)
class ModelBundle:
    """A trained model with its encoder, statistics, threshold and test metrics."""

    model: GBTClassificationModel
    encoder: FeatureEncoder
    statistics: Dimensions
    threshold: float
    metrics: dict[str, Any]
    model_date: date

    def save(
        self,
        spark: SparkSession,
        run: RunFolder,
        reason: str,
        copied_from: date | None = None,
    ) -> None:
        """Write or overwrite a run's bundle. The provenance file stays empty until all other artifacts are written."""
        bundle_dir = run / runs.BUNDLE
        files.write_text(spark, f"{bundle_dir}/{runs.PROVENANCE_FILE}", "")
        run_in_parallel(
            spark,
            lambda: self.model.write()
            .overwrite()
            .save(f"{bundle_dir}/{runs.MODEL_FILE}"),
            lambda: self.encoder.save(f"{bundle_dir}/{runs.ENCODER_FILE}"),
            lambda: save_statistics(self.statistics, f"{bundle_dir}/{runs.STATISTICS}"),
        )
        files.write_text(
            spark, f"{bundle_dir}/{runs.THRESHOLD_FILE}", str(self.threshold)
        )
        files.write_json(spark, f"{bundle_dir}/{runs.METRICS_FILE}", self.metrics)
        provenance = {
            "run_date": run.run_date,
            "model_date": self.model_date,
            "copied_from": copied_from,
        }
        files.write_json(
            spark,
            f"{bundle_dir}/{runs.PROVENANCE_FILE}",
            provenance | {"reason": reason},
        )

    @classmethod
    def load(cls, spark: SparkSession, run: RunFolder) -> ModelBundle:
        """Load a run's bundle."""
        bundle_dir = run / runs.BUNDLE
        return cls(
            GBTClassificationModel.load(f"{bundle_dir}/{runs.MODEL_FILE}"),
            FeatureEncoder.load(spark, f"{bundle_dir}/{runs.ENCODER_FILE}"),
            load_statistics(spark, f"{bundle_dir}/{runs.STATISTICS}"),
            float(files.read_text(spark, f"{bundle_dir}/{runs.THRESHOLD_FILE}")),
            files.read_json(spark, f"{bundle_dir}/{runs.METRICS_FILE}"),
            get_model_training_date(spark, run),
        )

    def coming_week(self, data: ForecastData) -> DataFrame:
        """Return all customer-product pairs for the coming week, with the features the model was trained on."""
        return self._with_features(data.panel.candidates(self._dimensions(data)))

    def score_coming_week(self, data: ForecastData) -> DataFrame:
        """Return the `coming_week` rows with their probability and prediction."""
        return self._score(self.coming_week(data))

    def score_test_weeks(self, data: ForecastData) -> DataFrame:
        """Return the panel rows for the test weeks, with inputs, label, probability and prediction."""
        return self._score(
            self._with_features(
                data.panel.rows(self._dimensions(data), data.split.weeks.test)
            )
        )

    def _dimensions(self, data: ForecastData) -> Dimensions:
        return self.encoder.coded(data.attributes + self.statistics)

    def _with_features(self, panel_df: DataFrame) -> DataFrame:
        return self.encoder.with_vector(with_week_calendar(panel_df))

    def _score(self, encoded_df: DataFrame) -> DataFrame:
        return with_prediction(with_probability(self.model, encoded_df), self.threshold)


def get_model_training_date(spark: SparkSession, run: RunFolder) -> date:
    """Return the date of the run that trained the model in this run's bundle."""
    provenance = files.read_json(spark, run / f"{runs.BUNDLE}/{runs.PROVENANCE_FILE}")
    return date.fromisoformat(provenance["model_date"])
