"""The daily run of all segments. The failing provider is made up for the test."""

from __future__ import annotations

from audience_engine.functions.executor import ship_by_value
from audience_engine.operators import delivery
from audience_engine.plans import runs, segment_runs, segments

ship_by_value(__name__)


def accepting(campaign_id, recipients, key):
    return 200, {}


def test_every_segment_runs_by_its_own_plan_and_only_once(spark, sf_dir, scratch):
    first = {r.segment_id: r for r in segment_runs.daily_segment_run(
        spark, sf_dir, send_batch=accepting, state_dir=scratch).collect()}
    summary = {r.segment_id: r for r in segments.segment_run_summary(spark, sf_dir).collect()}
    planned = {(r.segment_id, r.disposition): r["count"] for r in
               segments.segment_plan_sends(spark, sf_dir).groupBy("segment_id", "disposition").count().collect()}
    assert first.keys() == summary.keys()
    for name, row in first.items():
        expected = summary[name]
        assert (row.action, row.audience_size, row.verdict) == (expected.action, expected.audience_size, expected.verdict)
        assert row.total_sent == (planned.get((name, "pending"), 0) if row.verdict == "ok" else 0)
        assert row.total_sent + row.total_skipped == (row.audience_size if row.verdict == "ok" else 0)
    assert any(r.total_sent for r in first.values())
    paths = runs.CampaignPaths(scratch)
    batches = spark.read.parquet(paths.batches)
    assert batches.count() == batches.select("batch_id").distinct().count()
    before = spark.read.parquet(paths.history).count()
    again = segment_runs.daily_segment_run(spark, sf_dir, send_batch=accepting, state_dir=scratch).collect()
    assert sum(r.total_sent for r in again) == 0
    assert spark.read.parquet(paths.history).count() == before
    statuses = {r.status for r in spark.read.parquet(scratch + "/segment_runs").collect()}
    assert statuses == {"sent", "skipped (model unavailable)"}


def test_a_failing_segment_leaves_the_others_sent(spark, sf_dir, scratch, monkeypatch):
    send = runs.send_campaign

    def failing(spark, rows, campaign_id, *args, **options):
        if campaign_id == "winback_sms_2025":
            raise RuntimeError("no client for this campaign")
        return send(spark, rows, campaign_id, *args, **options)

    monkeypatch.setattr(runs, "send_campaign", failing)
    rows = segment_runs.daily_segment_run(spark, sf_dir, send_batch=accepting, state_dir=scratch).collect()
    sent = {r.campaign_id: r.total_sent for r in rows if r.verdict == "ok"}
    assert sent.pop("winback_sms_2025") == 0 and sent and all(sent.values())
    stored = {r.campaign_id: r.status for r in spark.read.parquet(scratch + "/segment_runs").collect()}
    assert stored["winback_sms_2025"] == "error: RuntimeError: no client for this campaign"
    log = delivery.read_log(spark, runs.CampaignPaths(scratch).log)
    assert {r.campaign_id for r in log.select("campaign_id").distinct().collect()} == set(sent)
