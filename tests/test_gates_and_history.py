"""Freshness and size gates, history windows and their edges."""

from __future__ import annotations

import datetime as dt

import pytest

from audience_engine.operators import gates

HIST_DDL = "campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, total_failed BIGINT"
D = dt.date(2025, 4, 29)


def history(spark, sizes, campaign="c"):
    rows = [(campaign, D - dt.timedelta(days=k), s, s, 0) for k, s in sizes.items()]
    return spark.createDataFrame(rows, HIST_DDL)


def audience(spark, n):
    return spark.createDataFrame([(f"r_{i}",) for i in range(n)], "renter_id STRING")


@pytest.mark.parametrize("size,verdict", [(0, "empty"), (200, "ok"), (201, "anomaly"), (5, "ok")])
def test_size_gate_verdicts(spark, size, verdict):
    hist = history(spark, {1: 100, 14: 100, 15: 100000, 0: 100000})
    row = gates.audience_size_gate(audience(spark, size), hist, "c", D).first()
    assert (row["audience_size"], row["baseline"], row["verdict"]) == (size, 100.0, verdict)


@pytest.mark.parametrize("sizes", [{}, {3: 0}])
def test_missing_or_zero_baseline_passes(spark, sizes):
    hist = history(spark, sizes) if sizes else spark.createDataFrame([], HIST_DDL)
    row = gates.audience_size_gate(audience(spark, 50), hist, "c", D).first()
    assert row["verdict"] == "ok"


def test_other_campaigns_do_not_count(spark):
    hist = history(spark, {1: 10}).unionByName(history(spark, {1: 1000}, campaign="other"))
    assert gates.audience_size_gate(audience(spark, 25), hist, "c", D).first()["verdict"] == "anomaly"


def test_freshness(spark):
    scores = spark.createDataFrame(
        [("a", dt.datetime(2025, 4, 29, 23, 59, tzinfo=dt.timezone.utc)),
         ("a", dt.datetime(2025, 4, 30, 0, 0, tzinfo=dt.timezone.utc))],
        "renter_id STRING, scored_at TIMESTAMP")
    row = gates.score_freshness(scores, D).first()
    assert (row["n_rows"], row["is_fresh"]) == (1, True)
    assert gates.score_freshness(scores, D, min_rows=2).first()["is_fresh"] is False
    empty = gates.score_freshness(scores, dt.date(2025, 4, 1)).first()
    assert (empty["latest_scored_at"], empty["n_rows"], empty["is_fresh"]) == (None, 0, False)


def test_anomaly_levels_both_directions(spark):
    sizes = {k: 100 + (k % 2) * 10 for k in range(1, 15)}
    base = history(spark, sizes)
    high = base.unionByName(history(spark, {0: 130}))
    low = base.unionByName(history(spark, {0: 70}))
    level = {r["run_date"]: r["level"] for r in gates.audience_anomalies(high).collect()}
    assert level[D] == "page"
    level = {r["run_date"]: (r["z"], r["level"]) for r in gates.audience_anomalies(low).collect()}
    assert level[D][0] < -3 and level[D][1] == "page"


def test_completion_and_burn(spark):
    rows = [("c", D - dt.timedelta(days=k), 0, 990, 10) for k in range(30)]
    hist = spark.createDataFrame(rows, "campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, "
                                       "total_failed BIGINT")
    slo = {r["run_date"]: r for r in gates.completion_slo(hist).collect()}[D]
    assert (slo["sent_30d"], slo["failed_30d"], slo["meets"]) == (29700, 300, True)
    burn = {r["run_date"]: r for r in gates.error_budget_burn(hist).collect()}[D]
    assert burn["failed_7d"] == 70 and burn["attempts_30d"] == 30000
    assert burn["burn"] == pytest.approx(70 / 300) and burn["freeze"] is False
