"""Score landing report, updated as score files arrive.

Each micro-batch is reduced to one row per score date and renter, with its row count and latest
time. The report of a date merges these rows, so a score that arrives days late is still counted on
its own date, and distinct renters are exact across batches. Only dates with new scores are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.functions.time import utc_date
from audience_engine.schemas import TABLE_DDL
from audience_engine.streaming import daily
from audience_engine.streaming.common import file_stream, run_available

PARTIAL_DDL = "renter_id STRING, n_rows BIGINT, latest_scored_at TIMESTAMP"
REPORT_DDL = "n_rows BIGINT, n_renters BIGINT, latest_scored_at TIMESTAMP"


def partial_landing(scores: DataFrame) -> DataFrame:
    return scores.groupBy(utc_date("scored_at").alias("day"), "renter_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("scored_at").alias("latest_scored_at")
    )


def landing_report(partials: DataFrame) -> DataFrame:
    """``day, n_rows, n_renters, latest_scored_at`` from the partials."""
    merged = partials.groupBy("day", "renter_id").agg(
        F.sum("n_rows").alias("n_rows"), F.max("latest_scored_at").alias("latest_scored_at")
    )
    return merged.groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count("renter_id").alias("n_renters"),
        F.max("latest_scored_at").alias("latest_scored_at"),
    )


def start_score_freshness(spark: SparkSession, source_path: str, root: str, checkpoint: str, *,
                          available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    scores = file_stream(spark, source_path, TABLE_DDL["renter_send_scores"], max_files_per_trigger)
    return daily.start_landing(scores, partial_landing, root, checkpoint, available_now=available_now,
                               processing_time="5 minutes")


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The landing report of all complete batches; attempts that were cut off do not count."""
    found = daily.refreshed(spark, root, "landing", PARTIAL_DDL, landing_report, REPORT_DDL)
    return found.select(F.col("day").alias("score_date"), "n_rows", "n_renters", "latest_scored_at")


def score_freshness_available(spark: SparkSession, source_path: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    run_available([start_score_freshness(spark, source_path, root, checkpoint,
                                         max_files_per_trigger=max_files_per_trigger)])
    return read_report(spark, root)
