"""Continuous activity load: new event files append to the partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from audience_engine.operators.ingest import read_activity_table, split_activity
from audience_engine.schemas import TABLE_DDL
from audience_engine.streaming.common import file_stream, run_available


def start_activity_ingest(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str,
                          checkpoint_root: str, *, available_now: bool = True,
                          processing_time: str | None = None,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start the two file-sink streams (kept rows, quarantined rows).

    Each sink commits a micro-batch through its metadata log, so readers of
    ``table_path`` see every row exactly once and a stopped job resumes from
    its checkpoint without loss or repeats. Late rows land in their own
    ``event_date`` partition.
    """
    events = file_stream(spark, source_path, TABLE_DDL["renter_activity"], max_files_per_trigger)
    kept, quarantine = split_activity(events)

    def start(df: DataFrame, path: str, name: str, partition: bool) -> StreamingQuery:
        writer = df.writeStream.format("parquet").option("checkpointLocation", f"{checkpoint_root}/{name}")
        if partition:
            writer = writer.partitionBy("event_date")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "1 minute")
        return writer.start(path)

    return [start(kept, table_path, "kept", True), start(quarantine, quarantine_path, "quarantine", False)]


def ingest_available(spark: SparkSession, source_path: str, table_path: str, quarantine_path: str,
                     checkpoint_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now, then return the stored table."""
    run_available(start_activity_ingest(spark, source_path, table_path, quarantine_path, checkpoint_root,
                                        max_files_per_trigger=max_files_per_trigger))
    return read_activity_table(spark, table_path)
