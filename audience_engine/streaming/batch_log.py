"""Provider request counters and 5xx windows over the batch log as a stream.

The log's lines are stored by send date. A repeated line of a batch may arrive any time later, so the
reports count each ``batch_id`` once among its date's lines instead of dropping repeats in the stream,
which would need every batch id kept forever. A refresh reads only the dates with new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.functions.time import utc_date
from audience_engine.operators import delivery_metrics as dm
from audience_engine.schemas import TABLE_DDL
from audience_engine.streaming import daily
from audience_engine.streaming.common import file_stream, run_available

BATCH_COLUMNS = ["batch_id", "campaign_id", "batch_size", "status_code", "attempts", "sent_at"]
BATCH_DDL = ("batch_id BIGINT, campaign_id STRING, batch_size INT, status_code INT, attempts INT, "
             "sent_at TIMESTAMP")
COUNTERS = ["requests", "recipients", "calls"]


def start_batch_log(spark: SparkSession, source_path: str, root: str, checkpoint: str, *,
                    available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = file_stream(spark, source_path, TABLE_DDL["send_batches"], max_files_per_trigger)
    return daily.start_landing(lines, lambda batch: batch.select(*BATCH_COLUMNS, utc_date("sent_at").alias("day")),
                               root, checkpoint, available_now=available_now)


def request_metrics_available(spark: SparkSession, source_path: str, root: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    run_available([start_batch_log(spark, source_path, root, checkpoint,
                                   max_files_per_trigger=max_files_per_trigger)])
    of_days = daily.refreshed(
        spark, root, "requests", BATCH_DDL, lambda rows: dm.request_metrics(rows, "day"),
        "campaign_id STRING, status_code INT, requests BIGINT, recipients BIGINT, calls BIGINT",
    )
    return of_days.groupBy("campaign_id", "status_code").agg(*[F.sum(c).alias(c) for c in COUNTERS])


def error_rate_available(spark: SparkSession, source_path: str, root: str, checkpoint: str,
                         window: str = "10 minutes", limit: float = 0.05,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    run_available([start_batch_log(spark, source_path, root, checkpoint,
                                   max_files_per_trigger=max_files_per_trigger)])
    of_days = daily.refreshed(
        spark, root, f"errors-{window.replace(' ', '-')}", BATCH_DDL,
        lambda rows: dm.error_counts(dm.distinct_batches(rows), window, "day"),
        "campaign_id STRING, window_start TIMESTAMP, window_end TIMESTAMP, requests BIGINT, errors BIGINT",
    )
    # A window that doesn't divide a day has a part on each side of midnight.
    whole = of_days.groupBy("campaign_id", "window_start", "window_end").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )
    return dm.with_error_rate(whole, limit)
