"""Loading raw activity into the date-partitioned activity table.

Rows keep all six declared columns as they are (no trimming or case change,
repeats kept, since every event counts) plus ``event_date``, the UTC date of
the event. Rows without an id, a type or a time cannot be used and go to a
quarantine table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.sources import versions
from audience_engine.schemas import STORED_ACTIVITY_DDL, TABLE_DDL

ACTIVITY_COLUMNS = ["renter_id", "event_type", "event_timestamp", "property_id", "channel", "utm_source"]


def usable_event() -> F.Column:
    return F.col("renter_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_timestamp").isNotNull()


def split_activity(activity: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantine)``: kept rows gain ``event_date``; quarantined rows
    are the input rows as they are."""
    rows = activity.select(*ACTIVITY_COLUMNS)
    kept = rows.where(usable_event()).withColumn("event_date", utc_date("event_timestamp"))
    quarantine = rows.where(~usable_event())
    return kept, quarantine


def load_activity(activity: DataFrame, table_root: str, quarantine_root: str) -> tuple[str, str]:
    """Replace the stored activity table and its quarantine with this load.

    Both are published as new versions (see ``sources.versions``), so the
    previous load stops being visible without being deleted. The write is
    rebalanced on ``event_date`` so each date's files come from few tasks,
    while adaptive execution splits a date that holds much more than its
    share of rows. Returns the paths of the two new versions.
    """
    kept, quarantine = split_activity(activity)
    table = versions.publish(kept.hint("rebalance", "event_date"), table_root, partition_by=("event_date",))
    quarantined = versions.publish(quarantine, quarantine_root)
    return table, quarantined


def read_activity_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows of one stored activity folder (a published version or a stream's sink)."""
    return spark.read.schema(STORED_ACTIVITY_DDL).parquet(table_path)


def read_current_load(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest published batch load at ``table_root``."""
    return versions.read_latest(spark, table_root, STORED_ACTIVITY_DDL)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(TABLE_DDL["renter_activity"]).parquet(quarantine_path)
