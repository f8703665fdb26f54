"""Tests that sketch estimates stay within their error bounds and the accompanying counts are exact."""

import numpy as np
import pandas as pd
import pytest

from cratecast.plans import exploration
from tests.support import run_duckdb_query

RANK_ERROR = 0.001


def assert_near_quantile(values, estimate, quantile):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + RANK_ERROR) * len(values)
    assert (values <= estimate).sum() >= (quantile - RANK_ERROR) * len(values)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantile_profile(spark, data_dir):
    table_by_column = {
        "items": "purchases",
        "payment": "purchases",
        "x": "outlets",
        "y": "outlets",
    }
    rows = exploration.approx_quantile_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == list(table_by_column)
    for row in rows:
        query = f"SELECT {row.column_name} AS v FROM {table_by_column[row.column_name]} WHERE v IS NOT NULL"
        values = np.array([record["v"] for record in run_duckdb_query(data_dir, query)])
        assert (row.n, row.min, row.max) == (len(values), values.min(), values.max())
        for estimate, quantile in ((row.q25, 0.25), (row.median, 0.5), (row.q75, 0.75)):
            assert_near_quantile(values, estimate, quantile)
        iqr_margin = 1.5 * (row.q75 - row.q25)
        assert (
            row.outliers
            == ((values < row.q25 - iqr_margin) | (values > row.q75 + iqr_margin)).sum()
        )
