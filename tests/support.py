"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from cratecast.session import BROADCAST_BYTES, HEAVY_GROUP_ROWS
from cratecast.sources import files
from cratecast.sources.schemas import TABLES
from cratecast.sources.tables import create_small_table

# Force the large-data code paths on small tables: disable broadcasts and split groups as if they were skewed.
LARGE_DATA_CONF = {
    BROADCAST_BYTES: "-1",
    HEAVY_GROUP_ROWS: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
MAX_CONCURRENT_QUERIES = 6


def create_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_table(
        spark, (dict(zip(struct.names, row, strict=True)) for row in rows), struct
    )


def write_tables(folder: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every input table to `folder` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def run_concurrently(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `work` to a thread pool for each distinct `name` among the selected tests that use the fixture.

    Running small queries one at a time would leave cores idle.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    try:
        yield {
            name: pool.submit(work, name)
            for name in dict.fromkeys(
                item.callspec.params["name"] for item in test_items
            )
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def interrupt_before_marker(place: str) -> Iterator[None]:
    """Simulate a crash just before writing a marker file whose path contains `place`."""
    original_write_text = files.write_text

    def write_or_raise(
        spark: SparkSession, path: str, text: str, overwrite: bool = True
    ) -> None:
        if place in path:
            raise InterruptedError(path)
        original_write_text(spark, path, text, overwrite)

    with mock.patch.object(files, "write_text", write_or_raise):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text, raising the metadata length limit to avoid truncation."""
    buffer = StringIO()
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ), redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def run_duckdb_query(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB SQL query against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    relation = connection.sql(statement)
    columns = relation.columns
    return [dict(zip(columns, row, strict=True)) for row in relation.fetchall()]


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def _sort_key(row: dict) -> tuple:
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        float(f"{value:.7g}") for value in row.values() if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)}, expected {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in expected_row
        ), f"\n     got {actual_row}\nexpected {expected_row}"
