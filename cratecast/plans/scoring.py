"""Batch scoring of all customer-product pairs for the next week.

The saved model is the latest one in the `model_nodes` table, or is loaded from the `trained_run` folder if given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from cratecast.features.examples import ForecastData
from cratecast.features.matrix import ProcessedData
from cratecast.models.bundle import ModelBundle
from cratecast.models.training import Retraining
from cratecast.models.tree_export import model_and_candidates
from cratecast.operators.ordering import top_k
from cratecast.sources import runs
from cratecast.sources.runs import RunFolder
from cratecast.sources.schemas import PAIR
from cratecast.sources.tables import read_inputs, write_table


def _score_candidates(
    spark: SparkSession, data_dir: str, trained_run: str | None
) -> DataFrame:
    model, candidates = model_and_candidates(spark, data_dir, trained_run)
    return model.score(candidates).select(
        *PAIR, "week", "margin", "probability", "prediction"
    )


def build_scoring_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next week's candidates with their recent history features and imputed attributes."""
    return ProcessedData.of(*read_inputs(spark, data_dir)).candidates()


def score_next_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Score next week's candidates with the run's model bundle, and write the predictions with their inputs.

    If the run has no bundle yet, one is trained and exported first.
    """
    run = RunFolder.at(spark, output_dir, run_date)
    data = ForecastData.of(*read_inputs(spark, data_dir))
    if not runs.has_bundle(spark, run):
        Retraining(spark, run, data.examples()).train_and_export()
    predictions = write_table(
        ModelBundle.load(spark, run).score_coming_week(data), run / runs.PREDICTIONS
    )
    return predictions.select(*PAIR, "week", "probability", "threshold", "prediction")


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    trained_run: str | None = None,
) -> DataFrame:
    """Score next week's candidates with the latest model exported as tree nodes, and write the predictions."""
    scored = _score_candidates(spark, data_dir, trained_run)
    return write_table(
        scored, RunFolder.at(spark, output_dir, run_date) / runs.PREDICTIONS
    )


def next_week_call_list(
    spark: SparkSession, data_dir: str, trained_run: str | None = None
) -> DataFrame:
    """Return each customer's top five products for next week, ranked by the saved model's predicted probability."""
    scored = _score_candidates(spark, data_dir, trained_run).select(
        *PAIR, "week", "probability"
    )
    return top_k(scored, ["customer_id"], [desc("probability"), "product_id"], 5)
