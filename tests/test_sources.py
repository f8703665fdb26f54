"""Tests for I/O and restarts: history, persisted panel rows, CSV lists, uploads and the shared checkpoint directory."""

from datetime import date, datetime
from types import SimpleNamespace

import pandas as pd
import pytest

from cratecast.operators.joins import DuplicateKeyError
from cratecast.plans import panels
from cratecast.session import run_in_parallel
from cratecast.sources import files
from cratecast.sources.schemas import PURCHASES
from cratecast.sources.scratch import intermediate_scope, materialize, get_shared_folder
from cratecast.sources.tables import collect_at_most, read_uploaded_file
from tests.awkward_tables import PRODUCTS
from tests.support import create_df, records, settings, write_tables

ORDER_LINES = [
    (1, 1, order, datetime(2024, order, 1), 1.0, None) for order in range(1, 5)
] + [(None,) * 6]


def test_files_written_by_pandas_are_cast_to_declared_schema(spark, tmp_path):
    upload_pdf = pd.DataFrame(ORDER_LINES, columns=PURCHASES.names).astype(
        {"purchase_date": "datetime64[ns]", "items": "Int32"}
    )
    upload_pdf.rename(columns={"items": "ITEMS"}).astype(
        {"payment": "float32"}
    ).to_parquet(tmp_path / "sent.parquet")
    loaded_df = read_uploaded_file(spark, f"{tmp_path}/sent.parquet")
    assert loaded_df.dtypes == create_df(spark, [], PURCHASES).dtypes
    assert list(map(tuple, loaded_df.collect())) == ORDER_LINES


@pytest.mark.parametrize(
    "tables",
    [
        {
            "outlets": [
                (1, 1, 1, "BAR", -16.0, -60.0, 2, 1),
                (1, 1, 1, "SHOP", -16.0, -60.0, 2, 1),
            ]
        },
        {"products": [PRODUCTS[0], (*PRODUCTS[0][:-1], 9.0)]},
    ],
)
def test_processing_raises_on_duplicate_keys_after_cleaning(spark, tmp_path, tables):
    with pytest.raises(DuplicateKeyError):
        panels.build_processed_dataset(
            spark, write_tables(tmp_path, purchases=ORDER_LINES, **tables)
        )


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(
        spark, allow_core_overrides | {"spark.checkpoint.dir": str(tmp_path)}
    ):
        materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_intermediate_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(5))
    with intermediate_scope():
        scoped_dfs = [
            materialize(outer_df),
            *run_in_parallel(spark, lambda: materialize(outer_df)),
        ]
        paths = [df.inputFiles()[0] for df in scoped_dfs]
        assert all(files.exists(spark, path) for path in paths)
    assert not any(files.exists(spark, path) for path in paths)
    assert outer_df.count() == 5


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(cluster_session)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
