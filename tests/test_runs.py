"""The daily run's gates and report, and incremental sends from a stream."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from audience_engine.functions.executor import ship_by_value
from audience_engine.operators import delivery
from audience_engine.plans import runs
from audience_engine.streaming import sends

ship_by_value(__name__)

UTC = dt.timezone.utc
D = dt.date(2025, 4, 29)
AUDIENCE_DDL = ("renter_id STRING, email STRING, phone STRING, last_login TIMESTAMP, search_count BIGINT, "
                "days_since_login BIGINT, predicted_conversion_probability DOUBLE, model_version STRING")
SCORE_DDL = "renter_id STRING, predicted_conversion_probability DOUBLE, model_version STRING, scored_at TIMESTAMP"
HIST_DDL = ("campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, total_failed BIGINT, "
            "total_skipped BIGINT, elapsed_seconds DOUBLE")


def audience(spark, ids):
    return spark.createDataFrame([(i, None, "+15555550100", None, 3, 100, 0.9, "v1") for i in ids], AUDIENCE_DDL)


def scores(spark, day):
    return spark.createDataFrame([("r_1", 0.9, "v1", dt.datetime(day.year, day.month, day.day, 4, tzinfo=UTC))],
                                 SCORE_DDL)


def history(spark, size):
    return spark.createDataFrame([("camp", D - dt.timedelta(days=1), size, size, 0, 0, 1.0)], HIST_DDL)


def daily(spark, scratch, *, score_day=D, baseline=10, ids=("r_1", "r_2"), on_stop="report"):
    return runs.daily_run(
        spark, campaign_id="camp", run_date=D, scores=scores(spark, score_day),
        build_audience=lambda: audience(spark, list(ids)), history=history(spark, baseline),
        send_batch=delivery.dry_run_sender, paths=runs.CampaignPaths(scratch), on_stop=on_stop,
    ).first()


def test_stale_scores_stop_the_run(spark, scratch):
    row = daily(spark, scratch, score_day=D - dt.timedelta(days=1))
    assert row["status"] == "stopped_stale_scores" and row["total_sent"] is None
    with pytest.raises(runs.GateStopped):
        daily(spark, scratch + "/b", score_day=D - dt.timedelta(days=1), on_stop="raise")


def test_abnormal_size_stops_before_sending(spark, scratch):
    row = daily(spark, scratch, baseline=1, ids=("r_1", "r_2", "r_3"))
    assert (row["status"], row["verdict"], row["audience_size"]) == ("stopped_anomaly", "anomaly", 3)
    assert not os.path.exists(scratch + "/delivery_log")


def test_run_sends_and_reports_once(spark, scratch):
    first = daily(spark, scratch)
    assert (first["status"], first["total_sent"], first["total_skipped"]) == ("sent", 2, 0)
    second = daily(spark, scratch)
    assert (second["total_sent"], second["total_skipped"]) == (0, 2)
    stored = spark.read.parquet(scratch + "/campaign_runs").where("run_date = DATE'2025-04-29'").collect()
    assert [(r["total_sent"], r["total_skipped"]) for r in stored] == [(2, 0)]


def test_duplicate_profile_rows_are_sent_once(spark, scratch):
    paths = runs.CampaignPaths(scratch)
    summary = runs.send_campaign(spark, audience(spark, ["r_1", "r_1", "r_2"]), "camp", D,
                                 delivery.dry_run_sender, paths).first()
    assert (summary["total_sent"], summary["total_skipped"]) == (2, 1)


def test_stream_sends_only_new_candidates_after_restart(spark, scratch):
    source = scratch + "/candidates"
    os.makedirs(source)
    paths = runs.CampaignPaths(scratch + "/camp")
    ddl = audience(spark, []).schema

    def land(ids, i):
        audience(spark, ids).coalesce(1).write.parquet(f"{scratch}/tmp{i}")
        for name in os.listdir(f"{scratch}/tmp{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{scratch}/tmp{i}/{name}", f"{source}/batch-{i}.parquet")

    land(["r_1", "r_2"], 0)
    sends.send_available(spark, source, ddl, "camp", D, delivery.dry_run_sender, paths, scratch + "/ckpt")
    land(["r_2", "r_3"], 1)
    sends.send_available(spark, source, ddl, "camp", D, delivery.dry_run_sender, paths, scratch + "/ckpt")
    log = delivery.read_log(spark, paths.log).collect()
    sent = sorted(r["renter_id"] for r in log if r["outcome"] == "sent")
    skipped = sorted(r["renter_id"] for r in log if r["outcome"] == "skipped")
    assert sent == ["r_1", "r_2", "r_3"] and skipped == ["r_2"]
