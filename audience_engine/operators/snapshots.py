"""Dated audience snapshots: one Parquet folder per campaign and run date.

Each write publishes a new version of the dated snapshot (see
``sources.versions``); readers see only the newest one, so a rerun replaces
the snapshot completely and an empty result leaves it empty, without deleting
the earlier files. A dynamic partition overwrite would instead keep the old
rows when the new result is empty. Other dates and campaigns live in other
folders and are never touched.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import as_date, date_lit
from audience_engine.sources import versions


def snapshot_path(root: str, campaign_id: str, run_date: dt.date | str) -> str:
    if not campaign_id or "/" in campaign_id:
        raise ValueError(f"invalid campaign id for a snapshot path: {campaign_id!r}")
    return f"{root.rstrip('/')}/{campaign_id}/{as_date(run_date).strftime('%Y%m%d')}"


def with_run_columns(df: DataFrame, campaign_id: str, run_date: dt.date | str) -> DataFrame:
    """Prefix ``df`` with constant ``campaign_id`` and ``run_date`` columns."""
    return df.select(
        F.lit(campaign_id).cast("string").alias("campaign_id"), date_lit(run_date).alias("run_date"), "*"
    )


def write_snapshot(df: DataFrame, root: str, campaign_id: str, run_date: dt.date | str) -> str:
    """Replace the snapshot of ``campaign_id`` on ``run_date`` with ``df``; return
    the path of the new version."""
    return versions.publish(with_run_columns(df, campaign_id, run_date),
                            snapshot_path(root, campaign_id, run_date))


def read_snapshot(spark: SparkSession, root: str, campaign_id: str, run_date: dt.date | str,
                  schema=None) -> DataFrame:
    """The current snapshot; ``None`` if none was ever written."""
    return versions.read_latest(spark, snapshot_path(root, campaign_id, run_date), schema)
