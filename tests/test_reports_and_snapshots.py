"""Run history upkeep, outcome counts and dated snapshots."""

from __future__ import annotations

import datetime as dt

from audience_engine.operators import reports, snapshots
from audience_engine.plans import runs

HIST_DDL = ("campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, total_failed BIGINT, "
            "total_skipped BIGINT, elapsed_seconds DOUBLE")
D1, D2 = dt.date(2025, 4, 1), dt.date(2025, 4, 2)


def test_outcome_counts_count_distinct_rows(spark):
    log = spark.createDataFrame(
        [("c", D1, "a", "sent", 1), ("c", D1, "a", "sent", 1), ("c", D1, "a", "sent", 2), ("c", D1, "b", "failed", 1),
         ("c", D1, None, "skipped", None), ("c", D1, "x", "other", None), ("c", D2, "a", "skipped", None)],
        "campaign_id STRING, run_date DATE, renter_id STRING, outcome STRING, batch_id BIGINT")
    out = {r["run_date"]: tuple(r)[2:] for r in reports.run_outcome_counts(log).collect()}
    assert out == {D1: (4, 2, 1, 1), D2: (1, 0, 0, 1)}


def test_first_report_wins_and_rerun_is_a_no_op(spark, scratch):
    seed = spark.createDataFrame([("c", D1, 10, 9, 1, 0, 5.0)], HIST_DDL)
    summaries = spark.createDataFrame([("c", D1, 99, 99, 0, 0), ("c", D2, 3, 2, 1, 0)],
                                      "campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, "
                                      "total_failed BIGINT, total_skipped BIGINT")
    path = scratch + "/history"
    first = sorted(tuple(r) for r in runs.record_run(spark, path, seed, summaries).collect())
    second = sorted(tuple(r) for r in runs.record_run(spark, path, seed, summaries).collect())
    assert first == second
    assert first == [("c", D1, 10, 9, 1, 0, 5.0, "c:2025-04-01"), ("c", D2, 3, 2, 1, 0, None, "c:2025-04-02")]


def test_snapshot_replaces_and_clears(spark, scratch):
    root = scratch + "/snap"
    rows = spark.createDataFrame([("a",), ("b",)], "renter_id STRING")
    snapshots.write_snapshot(rows, root, "camp", D1)
    snapshots.write_snapshot(rows.limit(1), root, "camp", D2)
    snapshots.write_snapshot(rows.where("renter_id = 'b'"), root, "camp", D1)
    assert [r["renter_id"] for r in snapshots.read_snapshot(spark, root, "camp", D1).collect()] == ["b"]
    snapshots.write_snapshot(rows.where("false"), root, "camp", D1)
    assert snapshots.read_snapshot(spark, root, "camp", D1).count() == 0
    stored = snapshots.read_snapshot(spark, root, "camp", D2).collect()
    assert [(r["campaign_id"], r["run_date"], r["renter_id"]) for r in stored] == [("camp", D2, "a")]
