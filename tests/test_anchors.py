"""Tests for anchor rules, recomputing coverage and precision from the scored rows."""

import random

import pandas as pd
import pytest

from cratecast.models import anchors
from cratecast.models.anchors import find_anchors
from cratecast.sources.scratch import materialize
from tests.support import create_df

SCHEMA = "id int, x double, size double, brand string, prediction int"


def evaluate_condition(pdf, condition):
    feature, operator, operand = condition.rsplit(" ", 2)
    column, separator, category = feature.partition("=")
    values = pdf.get(column, pd.Series(None, pdf.index, float))
    if (values.dtype == object) != bool(separator):
        values = pd.Series(None, pdf.index, float)
    elif separator:
        values = (values == category).astype(float).where(values.notna())
    if operator == "is":
        return values.isna() == (operand == "missing")
    return values < float(operand) if operator == "<" else values >= float(operand)


def assert_rule_metrics_match(rules, scored, keys):
    joined = scored.merge(rules, on=[*keys, "prediction"], validate="1:1")
    assert len(joined) == len(scored)
    for (conditions, prediction), group in joined.groupby(
        [joined.conditions.map(tuple), "prediction"]
    ):
        covered = pd.DataFrame(
            {
                condition: evaluate_condition(joined, condition)
                for condition in conditions
            },
            joined.index,
        ).all(axis=1)
        assert covered[group.index].all()
        assert set(group.covered) == {covered.sum()}
        assert list(group.precision) == pytest.approx(
            [(joined.prediction[covered] == prediction).mean()] * len(group)
        )


def test_rules_use_categories_and_nulls_and_explain_majority_class(spark):
    rng = random.Random(5)
    points = [
        (
            rng.choice([None, *range(30)]),
            rng.random(),
            rng.choice(["Fizz", "Pop", None]),
        )
        for _ in range(900)
    ]
    rows = [
        (n, x, size, brand, int(x is None and brand == "Fizz"))
        for n, (x, size, brand) in enumerate(points)
    ]
    scored_df = create_df(spark, rows, SCHEMA)
    rules = find_anchors(
        scored_df, ["id"], {"brand=Fizz": [0.5], "size": [0.5], "x": [3.0, 9.0]}
    ).toPandas()
    assert_rule_metrics_match(rules, scored_df.toPandas(), ["id"])
    assert set(zip(rules.prediction, rules.conditions.map(", ".join), strict=True)) == {
        (1, "brand=Fizz >= 0.5, x is missing"),
        (0, "brand=Fizz < 0.5, x is missing"),
        (0, "brand=Fizz is missing, x is missing"),
        (0, "x is known"),
    }


def test_flags_rules_that_cannot_reach_target_precision(spark):
    rows = [(0, 0.0, None, None, 0), (1, 2.0, None, None, 0), (2, 3.0, None, None, 1)]
    rules_df = find_anchors(create_df(spark, rows, SCHEMA), ["id"], {"x": [1.005]})
    assert sorted(
        rules_df.select("id", "conditions", "precision", "meets_target").collect()
    ) == [
        (0, ["x < 1.005"], 1, True),
        (1, ["x >= 1.005"], 0.5, False),
        (2, ["x >= 1.005"], 0.5, False),
    ]


def test_materialized_schemas_stay_narrow_with_many_features(spark, monkeypatch):
    materialized_schemas = []
    monkeypatch.setattr(
        anchors,
        "materialize",
        lambda df: materialized_schemas.append(df.dtypes) or materialize(df),
    )
    rows = [
        (n, float(n % 7), None, f"b{n % 40}", int(n % 40 == 39 and n % 7 > 3))
        for n in range(560)
    ]
    scored_df = create_df(spark, rows, SCHEMA)
    thresholds = {f"brand=b{n}": [0.5] for n in range(40)} | {"x": [1.0, 2.0, 4.0, 6.0]}
    rules = find_anchors(scored_df, ["id"], thresholds).toPandas()
    assert_rule_metrics_match(rules, scored_df.toPandas(), ["id"])
    assert set(rules.conditions[rules.prediction == 1].map(", ".join)) == {
        "brand=b39 >= 0.5, x >= 4.0"
    }
    large_table_schemas = [
        dict(dtypes)
        for dtypes in materialized_schemas
        if {"id", "count"} & dict(dtypes).keys()
    ]
    assert large_table_schemas and all(
        len(schema) <= 6 and set(schema.values()) <= {"int", "bigint", "boolean"}
        for schema in large_table_schemas
    )
