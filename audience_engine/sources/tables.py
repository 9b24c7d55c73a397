"""Readers for the input tables, with their declared schemas.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Reading casts every declared column to its declared type, so a job sees the same
schema whatever writer produced the files; Catalyst removes casts that do
nothing and prunes the columns a job never touches, so the scan still reads
only what is used.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.schemas import TABLE_DDL


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _fields(name: str) -> list[T.StructField]:
    return list(T.StructType.fromDDL(TABLE_DDL[name]).fields)


def stream_path(tables_dir: str, name: str) -> str:
    """Path for a file stream source over table ``name``.

    File stream sources list a folder or a glob. A table kept as one file is
    turned into a glob that matches only that file (a one-character class on
    its last letter); a folder is returned as it is.
    """
    path = table_path(tables_dir, name)
    if os.path.isdir(path):
        return path
    return f"{path[:-1]}[{path[-1]}]"


#: Date partition columns kept when a table is stored partitioned by them, so
#: jobs can prune partitions with a filter on the date as well as the time.
DATE_PARTITIONS = {"renter_activity": "event_date", "renter_send_scores": "score_date"}


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` with their declared types
    (plus its date partition column, when the storage has one)."""
    fields = _fields(name)
    missing = [f.name for f in fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
    part = DATE_PARTITIONS.get(name)
    if part and part in df.columns:
        cols.append(F.col(part).cast("date").alias(part))
    return df.select(cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one declared table from a folder of tables."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), name)


class Tables:
    """Lazy access to the declared tables of one folder: ``Tables(spark, d).renter_profiles``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_DDL:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)

    def or_empty(self, name: str) -> DataFrame:
        """Table ``name``, or no rows if it was never written."""
        try:
            return getattr(self, name)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], TABLE_DDL[name])
