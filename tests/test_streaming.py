"""Streams resume from their checkpoint and agree with their batch forms."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from audience_engine.operators import delivery_metrics as dm
from audience_engine.operators import ingest
from audience_engine.operators import score_stats
from audience_engine.sources.tables import read_table
from audience_engine.streaming import activity, batch_log, daily, scores
from frames import spark_rows


def land(chunk, folder, i):
    """Drop ``chunk`` into ``folder`` as one new Parquet file, as a producer would."""
    chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{i}")
    src = f"{folder}/tmp-{i}"
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.replace(os.path.join(src, name), os.path.join(folder, f"landed-{i:03d}.parquet"))


def test_score_stream_restart_matches_batch(spark, sf_dir, scratch):
    table = read_table(spark, sf_dir, "renter_send_scores")
    source = scratch + "/in"
    os.makedirs(source)
    chunks = table.randomSplit([1.0, 1.0, 1.0], seed=3)
    for i, chunk in enumerate(chunks[:2]):
        land(chunk, source, i)
    scores.score_freshness_available(spark, source, scratch + "/partials", scratch + "/ckpt", max_files_per_trigger=1)
    land(chunks[2], source, 2)
    result = scores.score_freshness_available(spark, source, scratch + "/partials", scratch + "/ckpt")
    scores.score_freshness_available(spark, source, scratch + "/partials", scratch + "/ckpt")
    # An attempt that was cut off: a part of the first batch under a name that sorts first.
    daily.store_rows(scores.partial_landing(table.limit(3)), scratch + "/partials", 0, "a0")
    assert spark_rows(scores.read_report(spark, scratch + "/partials")) == spark_rows(result)
    assert spark_rows(result) == spark_rows(score_stats.score_freshness_by_day(table))


def test_batch_log_stream_counts_copies_across_micro_batches_once(spark, sf_dir, scratch):
    table = read_table(spark, sf_dir, "send_batches")
    source = scratch + "/in"
    os.makedirs(source)
    land(table, source, 0)
    land(table.limit(40), source, 1)
    got = batch_log.request_metrics_available(spark, source, scratch + "/batches", scratch + "/ckpt",
                                              max_files_per_trigger=1)
    assert spark_rows(got) == spark_rows(dm.request_metrics(table))
    windows = batch_log.error_rate_available(spark, source, scratch + "/batches", scratch + "/ckpt")
    assert spark_rows(windows) == spark_rows(dm.error_rate_windows(table))
    land(table.limit(7), source, 2)
    again = batch_log.request_metrics_available(spark, source, scratch + "/batches", scratch + "/ckpt")
    assert spark_rows(again) == spark_rows(dm.request_metrics(table))


def test_activity_stream_restart_neither_loses_nor_doubles(spark, sf_dir, scratch):
    table = read_table(spark, sf_dir, "renter_activity")
    source = scratch + "/in"
    os.makedirs(source)
    chunks = table.randomSplit([1.0, 1.0], seed=5)
    land(chunks[0], source, 0)
    out, quar, ckpt = scratch + "/table", scratch + "/quarantine", scratch + "/ckpt"
    activity.ingest_available(spark, source, out, quar, ckpt)
    land(chunks[1], source, 1)
    stored = activity.ingest_available(spark, source, out, quar, ckpt)
    kept, quarantine = ingest.split_activity(table)
    assert spark_rows(stored) == spark_rows(kept)
    assert spark_rows(ingest.read_quarantine(spark, quar)) == spark_rows(quarantine)


def test_batch_ingest_rerun_replaces(spark, sf_dir, scratch):
    table = read_table(spark, sf_dir, "renter_activity")
    out, quar = scratch + "/t", scratch + "/q"
    ingest.load_activity(table, out, quar)
    ingest.load_activity(table.limit(10), out, quar)
    ingest.load_activity(table, out, quar)
    kept, _ = ingest.split_activity(table)
    assert spark_rows(ingest.read_current_load(spark, out)) == spark_rows(kept)
    assert ingest.read_current_load(spark, out).count() == kept.count()


def test_a_refresh_reads_only_days_with_new_rows(spark, scratch):
    ddl, read = "day DATE, n BIGINT", []

    def report(rows):
        read.append({str(r.day) for r in rows.select("day").distinct().collect()})
        return rows.groupBy("day").agg(F.sum("n").alias("total"))

    def land_days(epoch, attempt, rows, complete=True):
        frame = spark.createDataFrame([(dt.date(2025, 4, day), n) for day, n in rows], ddl)
        daily.store_rows(frame, scratch, epoch, attempt)
        if complete:
            daily.log_attempt(frame, scratch, epoch, attempt)

    def totals():
        found = daily.refreshed(spark, scratch, "sums", "n BIGINT", report, "total BIGINT").collect()
        assert len(found) == len({r.day for r in found})
        return {r.day.day: r.total for r in found}

    assert totals() == {} and read == []
    land_days(0, "b", [(1, 1), (2, 2), (2, 3)])
    assert totals() == {1: 1, 2: 5}
    land_days(1, "a", [(2, 10), (3, 7)])
    land_days(1, "b", [(2, 10), (3, 7)])
    land_days(2, "a", [(1, 99)], complete=False)
    assert totals() == totals() == {1: 1, 2: 15, 3: 7}
    assert read == [{"2025-04-01", "2025-04-02"}, {"2025-04-02", "2025-04-03"}]
