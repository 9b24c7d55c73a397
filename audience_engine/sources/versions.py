"""Replacing a stored table without deleting anything.

A table that a rerun must replace (a dated snapshot, a full activity load) is
kept as versions: each write goes to a new ``version=<id>`` folder under the
table's root, and once that write has committed, one row naming it is
appended to the root's ``_versions`` log. Readers take the newest logged
version, so a replacement (including an empty one) takes effect at once and
completely, a crashed write is never seen, and no earlier files are removed.
Old versions stay until an operator prunes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_DDL = "version STRING, published_at TIMESTAMP"


def new_version_id() -> str:
    """Sortable by time, unique across writers."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/version={version}"


def publish(df: DataFrame, root: str, *, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    version = new_version_id()
    path = version_path(root, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    entry = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], LOG_DDL)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_versions")
    return path


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version at ``root``, or ``None`` if there is none."""
    try:
        log = spark.read.schema(LOG_DDL).parquet(f"{root.rstrip('/')}/_versions")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None
    return log.agg(F.max("version")).first()[0]


def read_latest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The newest committed version of the table at ``root`` (``None`` if none)."""
    version = latest_version(spark, root)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(root, version))


def read_if_written(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The rows stored at ``path``, or none if nothing was written there yet."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def read_all(spark: SparkSession, root: str, ddl: str) -> DataFrame:
    """The rows of every committed version at ``root``; none if nothing was published."""
    log = read_if_written(spark, f"{root}/_versions", LOG_DDL)
    return read_if_written(spark, root, f"{ddl}, version STRING").join(log, "version", "left_semi").drop("version")
