"""Tests comparing trees trained on binned features with Spark ML estimators, using synthetic data."""

import gc
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, floor, lit

from cratecast.functions.draws import uniform_draw
from cratecast.models import boosting
from cratecast.models.boosting import (
    BoostingSettings,
    TrainingData,
    fit_boosted_trees,
    with_probability,
)

NUM_ROWS = 6000


def generate_synthetic_examples(spark, num_partitions=2):
    features = [
        floor(uniform_draw(f"feature {i}", "id") * levels) / levels
        for i, levels in enumerate((2, 7, 30, 900))
    ]
    positive_probability = (
        0.1 + 0.4 * features[0] + 0.3 * features[1] * features[2] + 0.3 * features[3]
    )
    return spark.range(NUM_ROWS, numPartitions=num_partitions).select(
        (uniform_draw("label", "id") < positive_probability).cast("int").alias("label"),
        array_to_vector(array(*features, lit(1.0))).alias("features"),
        uniform_draw("draw", "id").alias("draw"),
    )


def predict_probabilities(model, df):
    return with_probability(model, df).toPandas().probability.to_numpy()


def test_trees_match_spark_gbt_without_subsampling(spark):
    df = generate_synthetic_examples(spark)
    settings = BoostingSettings(
        0.2, 4, subsample=1.0, feature_share=1.0, max_trees=5, min_leaf_share=0.03
    )
    model, _ = fit_boosted_trees(TrainingData(df, None), settings)
    spark_model = GBTClassifier(
        stepSize=0.2, maxDepth=4, maxIter=5, minWeightFractionPerNode=0.03
    ).fit(df)
    assert predict_probabilities(model, df) == pytest.approx(
        predict_probabilities(spark_model, df), abs=1e-6
    )
    assert model.featureImportances.toArray() == pytest.approx(
        spark_model.featureImportances.toArray(), abs=1e-5
    )


def test_continued_training_builds_only_the_final_model(spark, monkeypatch):
    df = generate_synthetic_examples(spark)
    build_model_spy = mock.Mock(wraps=boosting.boosted_model)
    monkeypatch.setattr(boosting, "boosted_model", build_model_spy)
    _, num_trees_trained = fit_boosted_trees(
        TrainingData(df, df), BoostingSettings(max_depth=2, max_trees=9, patience=1)
    )
    assert (
        num_trees_trained > boosting.INITIAL_PATIENCE_MULTIPLIER
        and build_model_spy.call_count == 1
    )
