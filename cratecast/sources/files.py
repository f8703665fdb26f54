"""Small-file I/O and folder listings through the Hadoop FileSystem API that Spark uses."""

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each file in a folder, skipping the hidden files that Spark also ignores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = {
        status.getPath().getName(): status
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    }
    return {
        name: statuses[name].getLen()
        for name in sorted(statuses)
        if not name.startswith((".", "_"))
    }


def copy_atomically(spark: SparkSession, source: str, target: str) -> None:
    """Copy to a hidden temp file next to `target`, then rename it, so an interruption leaves no partial `target`."""
    temp_path = f"{target.rpartition('/')[0]}/.unfinished-{uuid.uuid4().hex}"
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, temp_path),
        False,
        spark._jsc.hadoopConfiguration(),
    )
    rename(spark, temp_path, target)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, overwriting `target` if it exists."""
    hadoop, (fs, source_path) = spark._jvm.org.apache.hadoop.fs, _resolve_hadoop_path(
        spark, source
    )
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(
        fs, source_path, _resolve_hadoop_path(spark, target)[1], options
    )


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = True
) -> None:
    """Write a UTF-8 file, creating its folder if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first `limit` bytes of a file of any size."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file."""
    return read_bytes(spark, path).decode()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, serializing dates as ISO strings."""
    write_text(spark, path, json.dumps(document, indent=2, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document."""
    return json.loads(read_text(spark, path))


class TemporaryFolder:
    """A uniquely named temporary folder, deleted when the Spark application exits unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/intermediate-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
