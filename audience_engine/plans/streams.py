"""Streaming and ingest jobs over a folder of tables.

Each job streams a table's files with ``availableNow`` (process what is
there, then stop), keeps its checkpoint and outputs in a fresh work folder,
and returns the result read from storage. Run again on the same folders, a
stream resumes from its checkpoint and only new files are processed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import as_date, as_instant
from audience_engine.operators import delivery, ingest
from audience_engine.plans import runs
from audience_engine.plans.audience import DEFAULT_RUN_DATE, DEFAULT_THRESHOLD, _scored, _tables
from audience_engine.plans.campaign import SHADOW_CAMPAIGN, seeded_paths
from audience_engine.plans.segments import score_tables
from audience_engine.sources.tables import stream_path
from audience_engine.sources.workspace import new_work_dir
from audience_engine.streaming import activity, batch_log, scores, segment_starts
from audience_engine.streaming import sends as stream_sends_module


def activity_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load activity into the date-partitioned table (replacing the previous
    load) with unusable rows set aside; return the stored rows."""
    t = _tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "activity_ingest")
    table, _ = ingest.load_activity(t.renter_activity, f"{root}/renter_activity", f"{root}/quarantine")
    return ingest.read_activity_table(spark, table)


def stream_activity_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The activity load as a resumable stream; return the stored rows."""
    _tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "stream_activity_ingest")
    return activity.ingest_available(spark, stream_path(tables_dir, "renter_activity"),
                                     f"{root}/renter_activity", f"{root}/quarantine", f"{root}/checkpoints")


def stream_score_freshness(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-day score landing report maintained from the score stream."""
    _tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "stream_score_freshness")
    return scores.score_freshness_available(spark, stream_path(tables_dir, "renter_send_scores"),
                                            f"{root}/partials", f"{root}/checkpoint")


def stream_request_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Provider request counters maintained from the batch-log stream."""
    _tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "stream_request_metrics")
    return batch_log.request_metrics_available(spark, stream_path(tables_dir, "send_batches"),
                                               f"{root}/batches", f"{root}/checkpoint")


def stream_error_rate(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ten-minute provider 5xx windows maintained from the batch-log stream."""
    _tables(spark, tables_dir)
    root = work_dir or new_work_dir(spark, "stream_error_rate")
    return batch_log.error_rate_available(spark, stream_path(tables_dir, "send_batches"),
                                          f"{root}/batches", f"{root}/checkpoint")


def stream_sends(spark: SparkSession, tables_dir: str, campaign_id: str = SHADOW_CAMPAIGN,
                 run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                 send_batch: Callable = delivery.dry_run_sender, work_dir: str | None = None) -> DataFrame:
    """Deliver the day's candidates as they land in the campaign's landing folder,
    skipping everyone in the ledger; return this stream's delivery log.

    Each call adds the candidates that are new for the run date to the same folder, and the
    stream goes on from its checkpoint."""
    t = _tables(spark, tables_dir)
    d = as_date(run_date)
    paths = seeded_paths(spark, t, "stream_sends", send_batch, work_dir, campaign_id)
    landed = stream_sends_module.land_candidates(_scored(t, d, threshold, "sms"), paths.landing(campaign_id), d)
    stream_sends_module.send_available(spark, paths.landing(campaign_id), landed.schema, campaign_id, d, send_batch,
                                       paths, f"{paths.root}/checkpoints/{campaign_id}")
    return delivery.read_log(spark, paths.log).where(F.col("run_id").contains("__stream-"))


def stream_segment_runs(spark: SparkSession, tables_dir: str, first_date="2025-04-01", last_date=DEFAULT_RUN_DATE,
                        as_of=None, work_dir: str | None = None) -> DataFrame:
    """Start each segment once per date, as soon as its scores land, or apply its policy for a
    missing model when its waiting time is over.

    Decides what is due by ``as_of`` (now, unless given). Call it again with the same
    ``work_dir`` to go on from the checkpoint.
    """
    t = _tables(spark, tables_dir)
    now = as_instant(as_of) if as_of else dt.datetime.now(dt.timezone.utc)
    decided = segment_starts.start_segments_available(
        t, score_tables, stream_path(tables_dir, "renter_send_scores"),
        work_dir or new_work_dir(spark, "stream_segment_runs"), as_date(first_date), as_date(last_date), now,
    )
    return decided.drop("snapshot")
