"""Segment registry rules and per-segment actions."""

from __future__ import annotations

import datetime as dt

import pytest

from audience_engine.operators import segments as seg

SEG_DDL = ("id STRING, campaign_id STRING, sql_template STRING, model_table STRING, model_version_pin STRING, "
           "threshold DOUBLE, freshness_sla DOUBLE, on_model_missing STRING")
SCORED, UNSCORED = "sql/audience_scored.sql", "sql/audience_unscored.sql"
D = dt.date(2025, 6, 30)


def registry(spark, rows):
    return spark.createDataFrame(rows, SEG_DDL)


def good(i, **over):
    row = dict(id=f"s{i}", campaign_id=f"c{i}", sql_template=SCORED, model_table="ml.renter_send_scores",
               model_version_pin=None, threshold=0.3, freshness_sla=2.0, on_model_missing="wait")
    row.update(over)
    return tuple(row.values())


@pytest.mark.parametrize("over", [dict(threshold=1.5), dict(threshold=-0.1), dict(freshness_sla=0.0),
                                  dict(on_model_missing="retry"), dict(model_table="renter_send_scores"),
                                  dict(model_table="a.b.c"), dict(model_table=".b"), dict(campaign_id=None),
                                  dict(threshold=None)])
def test_broken_rules_are_rejected(spark, over):
    out = seg.check_registry(registry(spark, [good(1), good(2, **over)])).collect()
    by = {r["id"]: r for r in out}
    assert by["s1"]["valid"] and by["s1"]["reason"] is None
    assert not by["s2"]["valid"] and by["s2"]["reason"]


def test_duplicate_ids_are_rejected(spark):
    out = seg.check_registry(registry(spark, [good(1), good(1, campaign_id="x"), good(2)])).collect()
    assert sorted((r["id"], r["valid"]) for r in out) == [("s1", False), ("s1", False), ("s2", True)]


def scores(spark, versions):
    at = dt.datetime(2025, 6, 30, 3, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([("r", 0.5, v, at) for v in versions],
                                 "renter_id STRING, predicted_conversion_probability DOUBLE, model_version STRING, "
                                 "scored_at TIMESTAMP")


def test_actions(spark):
    rows = [
        good(1),
        good(2, model_version_pin="v9", on_model_missing="wait", freshness_sla=2.0),
        good(3, model_version_pin="v9", on_model_missing="wait", freshness_sla=4.0),
        good(4, model_version_pin="v9", on_model_missing="skip"),
        good(5, model_version_pin="v9", on_model_missing="fallback_unscored"),
        good(6, model_table="ml.other_scores", on_model_missing="skip"),
        good(7, model_table="ml.other_scores", sql_template=UNSCORED, on_model_missing="skip"),
    ]
    out = seg.resolve_segments(registry(spark, rows), {"renter_send_scores": scores(spark, ["v1"])}, D).collect()
    actions = {r["segment_id"]: (r["fresh"], r["action"]) for r in out}
    assert actions == {"s1": (True, "send"), "s2": (False, "fail"), "s3": (False, "wait"), "s4": (False, "skip"),
                       "s5": (False, "fallback_unscored"), "s6": (False, "skip"), "s7": (False, "send")}


def audience_of(spark, ids):
    from audience_engine.operators.audience import AUDIENCE_COLUMNS

    kinds = {"last_login": "timestamp", "search_count": "bigint", "days_since_login": "int"}
    rows = spark.createDataFrame([(i,) for i in ids], "renter_id STRING")
    return rows.selectExpr(*[
        c if c == "renter_id" else f"CAST(NULL AS {kinds.get(c, 'string')}) AS {c}" for c in AUDIENCE_COLUMNS
    ])


def scores_of(spark, rows):
    at = dt.datetime(2025, 6, 30, 3)
    return spark.createDataFrame(
        [(r, p, v, at + dt.timedelta(minutes=m)) for r, p, v, m in rows],
        "renter_id STRING, predicted_conversion_probability DOUBLE, model_version STRING, scored_at TIMESTAMP",
    )


def test_audiences_by_pin_threshold_and_policy(spark):
    # r1: high under v1, then low under v2. r2: exactly the threshold. r3: no score.
    scores = scores_of(spark, [("r1", 0.9, "v1", 0), ("r1", 0.1, "v2", 5), ("r2", 0.3, "v2", 0)])
    rows = [good(1), good(2, model_version_pin="v1"), good(3, sql_template=UNSCORED),
            good(4, model_version_pin="v9", on_model_missing="fallback_unscored"),
            good(5, model_version_pin="v9", on_model_missing="skip")]
    tables = {"renter_send_scores": scores}
    resolved = seg.resolve_segments(registry(spark, rows), tables, D)
    out = seg.segment_audiences(resolved, audience_of(spark, ["r1", "r2", "r3"]), tables, D).collect()
    assert sorted((r.segment_id, r.renter_id, r.predicted_conversion_probability) for r in out if r.segment_id < "s3") == [
        ("s1", "r2", 0.3), ("s2", "r1", 0.9)]
    everyone = {(s, r) for s in ("s3", "s4") for r in ("r1", "r2", "r3")}
    rest = [r for r in out if r.segment_id >= "s3"]
    assert {(r.segment_id, r.renter_id) for r in rest} == everyone and len(rest) == 6
    assert all(r.predicted_conversion_probability is None for r in rest)


def test_any_number_of_segments_is_served(spark):
    tables = {"renter_send_scores": scores_of(spark, [("r1", 0.9, "v1", 0)])}
    resolved = seg.resolve_segments(registry(spark, [good(i) for i in range(1500)]), tables, D)
    out = seg.segment_audiences(resolved, audience_of(spark, ["r1", "r2"]), tables, D)
    assert out.select("segment_id").distinct().count() == out.count() == 1500


def test_plans_of_segments_that_share_a_campaign(spark):
    audiences = spark.createDataFrame(
        [("s1", "c", "r1", 0.5), ("s1", "c", "r2", 0.9), ("s1", "c", "r3", None), ("s1", "c", None, 0.8),
         ("s2", "c", "r1", 0.7), ("s2", "c", "r4", 0.1), ("s3", "d", "r2", 0.4), ("s3", "d", "r1", 0.4)],
        "segment_id STRING, campaign_id STRING, renter_id STRING, predicted_conversion_probability DOUBLE",
    ).selectExpr("*", "timestamp'2025-01-01' AS last_login", "'e' AS email", "'p' AS phone")
    ledger = spark.createDataFrame([("d", "r2"), ("other", "r1")], "campaign_id STRING, renter_id STRING")
    plan = seg.plan_segment_sends(audiences, ledger, batch_size=2).collect()
    assert {(r.segment_id, r.renter_id): (r.disposition, r.batch_id) for r in plan} == {
        ("s1", "r2"): ("pending", 0), ("s1", "r1"): ("pending", 0), ("s1", "r3"): ("pending", 1),
        ("s1", None): ("missing_renter_id", None), ("s2", "r1"): ("duplicate", None), ("s2", "r4"): ("pending", 0),
        ("s3", "r2"): ("already_sent", None), ("s3", "r1"): ("pending", 0)}
    with pytest.raises(ValueError, match="batch_size"):
        seg.plan_segment_sends(audiences, ledger, batch_size=0)


def test_only_the_day_of_partitioned_scores_is_read(spark, scratch):
    from audience_engine.operators import gates

    rows = scores_of(spark, [("r1", 0.9, "v1", 0)]).selectExpr("*", "DATE(scored_at) AS score_date")
    rows.write.partitionBy("score_date").parquet(scratch + "/scores")
    stored = spark.read.parquet(scratch + "/scores")
    tables = {"renter_send_scores": stored}
    for df in [gates.score_freshness(stored, D), seg.resolve_segments(registry(spark, [good(1)]), tables, D)]:
        assert "PartitionFilters: [isnotnull(score_date" in df._jdf.queryExecution().executedPlan().toString()
