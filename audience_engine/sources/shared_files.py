"""Small files on storage that the Spark driver and the executors share."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession

from audience_engine.functions.executor import ship_by_value

ship_by_value(__name__)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of its storage, as the executors need it."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(where).toString()


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a qualified path, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def write_whole(storage: fs.FileSystem, path: str, data: bytes) -> None:
    """Write a file that readers see whole or not at all. Names with a dot in front are ignored.

    Several tasks may write the same file at once; the last one stays.
    """
    folder, name = path.rsplit("/", 1)
    part = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    with storage.open_output_stream(part) as out:
        out.write(data)
    storage.move(part, path)
