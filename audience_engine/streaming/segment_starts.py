"""Segment runs started by arriving scores.

The score stream says that something landed; what to do follows from the tables. Each step first
stores the audiences of the segments that are due and then publishes the decisions, which name
that snapshot. A step that is cut off has published nothing and is repeated as a whole; one that is
repeated after publishing finds nothing due. So every segment is decided once per date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import as_instant, midnight, ts_lit, utc_date
from audience_engine.operators.backfill import daily_audiences
from audience_engine.operators.segment_starts import SEGMENT_DAY, segment_starts, started_audiences
from audience_engine.schemas import TABLE_DDL
from audience_engine.sources import versions
from audience_engine.sources.tables import Tables
from audience_engine.streaming.common import file_stream, run_available

DECISION_DDL = ("run_date DATE, segment_id STRING, campaign_id STRING, action STRING, decided_at TIMESTAMP, "
                "audience_size BIGINT, snapshot STRING")


def decisions(spark: SparkSession, root: str) -> DataFrame:
    """All published decisions, with the path of the snapshot that holds the segment's audience."""
    return versions.read_all(spark, f"{root}/decisions", DECISION_DDL)


def start_due(t: Tables, score_tables: Callable[[Tables], dict[str, DataFrame]], root: str, first: dt.date,
              last: dt.date, now: dt.datetime) -> None:
    """Decide every segment of the dates ``first`` to ``last`` that is due by ``now`` and undecided."""
    spark, scores = t.spark, score_tables(t)
    step = f"{root}/steps/{versions.new_version_id()}"
    due = segment_starts(t.segments, scores, first, last).where(F.col("decided_at") <= ts_lit(now))
    due.join(decisions(spark, root), SEGMENT_DAY, "left_anti").write.parquet(f"{step}/due")
    due = spark.read.schema(due.schema).parquet(f"{step}/due")
    span = due.agg(F.min("run_date"), F.max("run_date")).first()
    if span[0] is None:
        return
    audiences = daily_audiences(t.renter_profiles, t.renter_activity, t.suppression_list, *span)
    found = started_audiences(due, audiences, scores, *span)
    found.hint("rebalance", "run_date").write.partitionBy("run_date").parquet(f"{step}/audiences")
    sizes = spark.read.schema(found.schema).parquet(f"{step}/audiences").groupBy(*SEGMENT_DAY).agg(
        F.count(F.lit(1)).alias("audience_size")
    )
    decided = due.join(sizes, SEGMENT_DAY, "left").select(
        *SEGMENT_DAY, "campaign_id", "action", "decided_at",
        F.coalesce("audience_size", F.lit(0)).alias("audience_size"), F.lit(f"{step}/audiences").alias("snapshot"),
    )
    versions.publish(decided, f"{root}/decisions")


def start_segments_available(
    t: Tables, score_tables: Callable[[Tables], dict[str, DataFrame]], source_path: str, root: str,
    first: dt.date, last: dt.date, now: dt.datetime, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow the scores that are there, then decide what else is due by ``now``; return all decisions."""

    def on_scores(batch: DataFrame, epoch_id: int) -> None:
        landed = batch.where(F.col("scored_at") >= ts_lit(midnight(first))).agg(
            F.min(utc_date("scored_at")), F.max(utc_date("scored_at")), F.unix_micros(F.max("scored_at"))
        ).first()
        if landed[0] is not None and landed[0] <= last:
            seen = as_instant("1970-01-01") + dt.timedelta(microseconds=landed[2])
            start_due(t, score_tables, root, landed[0], min(landed[1], last), min(seen, now))

    stream = file_stream(t.spark, source_path, TABLE_DDL["renter_send_scores"], max_files_per_trigger)
    run_available([stream.writeStream.foreachBatch(on_scores).option("checkpointLocation", f"{root}/checkpoint")
                   .trigger(availableNow=True).start()])
    start_due(t, score_tables, root, first, last, now)
    return decisions(t.spark, root)
