"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cratecast.sources import files

log = logging.getLogger(__name__)

_scope: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "intermediate_tables", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cratecast-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, requested_folder: str | None) -> str:
    """Return the requested output folder, defaulting to a new one in the shared folder."""
    folder = requested_folder or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    log.info("writing to %s", folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed once and survives executor loss.

    Uses Parquet rather than a checkpoint so that downstream steps get column pruning and accurate size estimates
    for join planning. The files are deleted when the enclosing `intermediate_scope`, or else the application, exits.
    """
    spark = rows.sparkSession
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    if (temp_folders := _scope.get()) is not None:
        temp_folders.append(folder)
    rows.write.mode("append").parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """Delete the tables materialized within the block on exit, so they do not accumulate in a long-running job."""
    temp_folders: list[files.TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint, which unlike `materialize` preserves partitioning and row order."""
    sc = rows.sparkSession.sparkContext
    folder = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return rows.checkpoint()
