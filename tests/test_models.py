"""Tests for trained models, covering holdout evaluation and the artifacts written to the run folder."""

import json
import random
from dataclasses import replace
from datetime import date

import pandas as pd
import pytest

from cratecast.features.examples import ForecastData
from cratecast.models.boosting import (
    BoostingSettings,
    fit_boosted_trees,
    prepare_training_data,
)
from cratecast.sources import files
from cratecast.sources.runs import RunFolder
from cratecast.sources.tables import read_inputs
from tests.support import get_physical_plan, records

PANEL_KEY_COLUMNS = ["customer_id", "product_id", "week"]


def compute_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return ForecastData.of(*read_inputs(spark, small_dir)).examples()


@pytest.fixture(scope="module")
def rows(examples):
    return prepare_training_data(examples.sets, examples.split)


@pytest.fixture
def run(tmp_path):
    return RunFolder(str(tmp_path), date(2025, 1, 6))


def test_training_on_arrays_skips_vector_conversion_and_yields_same_trees(
    examples, rows
):
    array_data = prepare_training_data(examples.listed, examples.split)
    settings = BoostingSettings(max_trees=3)
    assert "UDF" in get_physical_plan(rows.train) and "UDF" not in get_physical_plan(
        array_data.train
    )
    array_trees, vector_trees = (
        fit_boosted_trees(data, settings).model.toDebugString
        for data in (array_data, rows)
    )
    assert array_trees == vector_trees


def test_early_stopping_respects_patience_and_keeps_best_iteration(rows):
    settings = BoostingSettings(learning_rate=0.5, max_depth=4, patience=3, tolerance=0)
    model, num_trees_trained = fit_boosted_trees(rows, settings)
    full_model, _ = fit_boosted_trees(
        rows._replace(stopping=None), replace(settings, max_trees=num_trees_trained)
    )
    losses = full_model.evaluateEachIteration(rows.stopping)
    assert (
        model.getNumTrees + settings.patience <= num_trees_trained < settings.max_trees
    )
    assert model.evaluateEachIteration(rows.stopping) == pytest.approx(
        losses[: losses.index(min(losses)) + 1]
    )
