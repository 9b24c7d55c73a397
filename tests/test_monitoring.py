"""Monitoring rules on hand-built rows and the approximate percentile bound."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from audience_engine.operators import delivery_metrics as dm
from audience_engine.operators import run_metrics
from audience_engine.plans import monitoring
from audience_engine.sources.tables import read_table

UTC = dt.timezone.utc
RUN_DDL = ("run_id STRING, campaign_id STRING, run_date DATE, try_number INT, started_at TIMESTAMP, "
           "ended_at TIMESTAMP, state STRING")


def t(h, m=0, day=1):
    return dt.datetime(2025, 1, day, h, m, tzinfo=UTC)


def test_overlaps_match_all_pairs(spark):
    rows = [("a", "c", dt.date(2025, 1, 1), 1, t(5), t(7), "success"),
            ("b", "c", dt.date(2025, 1, 1), 1, t(6), t(8), "success"),
            ("c", "c", dt.date(2025, 1, 1), 1, t(7), t(9), "success"),
            ("d", "c", dt.date(2025, 1, 1), 1, t(4), None, "running"),
            ("e", "c", dt.date(2025, 1, 3), 1, t(5, day=3), t(6, day=3), "success"),
            ("f", "other", dt.date(2025, 1, 1), 1, t(6), t(7), "success"),
            ("a", "c", dt.date(2025, 1, 1), 2, t(7), t(7), "failed")]
    got = {(r["run_id"], r["try_number"], r["other_run_id"], r["other_try_number"])
           for r in run_metrics.overlapping_runs(spark.createDataFrame(rows, RUN_DDL)).collect()}
    expected = set()
    for a in rows:
        for b in rows:
            if a[1] != b[1] or (a[4], a[0], a[3]) >= (b[4], b[0], b[3]):
                continue
            if (a[5] is None or b[4] < a[5]) and (b[5] is None or a[4] < b[5]):
                expected.add((a[0], a[3], b[0], b[3]))
    assert got == expected and ("d", 1, "e", 1) in got


def test_outage_streaks_need_five_in_a_row(spark):
    statuses = [200, 503, 503, 503, 503, 503, 200, 500, None, 429, 503, 200, 503]
    rows = [(i, "c", "run", i, 100, s, 1, 10.0, None, None, None, t(5, i)) for i, s in enumerate(statuses)]
    df = spark.createDataFrame(rows, "batch_id BIGINT, campaign_id STRING, run_id STRING, batch_index INT, "
                                     "batch_size INT, status_code INT, attempts INT, elapsed_ms DOUBLE, "
                                     "error_type STRING, error STRING, failed_ids ARRAY<STRING>, sent_at TIMESTAMP")
    assert [(r["first_batch_id"], r["n_batches"]) for r in dm.outage_streaks(df.unionByName(df)).collect()] == [(1, 5)]


def test_latency_percentiles_within_rank_bound(spark, sf_dir):
    batches = dm.distinct_batches(read_table(spark, sf_dir, "send_batches"))
    values = {}
    for r in batches.select("campaign_id", "elapsed_ms").collect():
        values.setdefault(r["campaign_id"], []).append(r["elapsed_ms"])
    for r in monitoring.latency_percentiles(spark, sf_dir).collect():
        xs = sorted(values[r["campaign_id"]])
        n = len(xs)
        assert r["n"] == n
        for q, v in [(0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])]:
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n) + 1


LOG_DDL = ("campaign_id STRING, run_date DATE, run_id STRING, batch_id BIGINT, renter_id STRING, outcome STRING, "
           "status_code INT, attempts INT, elapsed_ms DOUBLE, error_type STRING, error STRING, response_body STRING, "
           "sent_at TIMESTAMP")
D1 = dt.date(2025, 1, 1)


def log_row(renter, outcome="sent", batch=1, body=None, status=200, at=None, campaign="c", day=D1):
    return (campaign, day, "run", batch, renter, outcome, status, 1, 1.0, None, None, body,
            at or dt.datetime(day.year, day.month, day.day, 5, tzinfo=UTC))


def test_reconcile_statuses(spark):
    log = spark.createDataFrame([log_row("a"), log_row("a"), log_row("b"), log_row("d"), log_row("d", batch=2),
                                 log_row("e", outcome="failed")], LOG_DDL)
    export = spark.createDataFrame(
        [("m1", "c", "a", "delivered", t(6)), ("m2", "c", "c", "delivered", t(6)), ("m3", "c", "d", "delivered", t(6)),
         ("m1", "c", "a", "delivered", t(6))],
        "message_id STRING, campaign_id STRING, renter_id STRING, status STRING, reported_at TIMESTAMP")
    got = {r["renter_id"]: (r["ours"], r["theirs"], r["status"])
           for r in dm.reconcile_deliveries(log, export).collect()}
    assert got == {"a": (1, 1, "matched"), "b": (1, 0, "missing"), "c": (0, 1, "unexpected"),
                   "d": (2, 1, "duplicated")}


def test_unsubscribe_window_bounds(spark):
    sent = t(5)
    log = spark.createDataFrame([log_row(r, at=sent) for r in ["a", "b", "c", "d", "e"]], LOG_DDL)
    week = dt.timedelta(days=7)
    sup = spark.createDataFrame(
        [("a", " Unsubscribed ", sent + week), ("b", "unsubscribed", sent + week + dt.timedelta(seconds=1)),
         ("c", "unsubscribed", sent), ("d", "bounced", sent + dt.timedelta(hours=1)),
         ("e", "unsubscribed", sent - dt.timedelta(days=1)), ("e", "unsubscribed", sent + dt.timedelta(days=3))],
        "renter_id STRING, suppression_reason STRING, suppressed_at TIMESTAMP")
    row = dm.campaign_outcomes(log, sup).first()
    assert (row["reached"], row["unsubscribed"]) == (5, 2)
    assert row["unsubscribe_rate"] == 0.4


def test_failure_breakdown_reads_json_replies(spark):
    bodies = ['{"error": {"code": 503, "message": "unavailable"}}', "not json", None, '{"error": {"code": "x"}}',
              '{"error": {"code": 503, "message": "unavailable"}}']
    log = spark.createDataFrame([log_row(f"r{i}", outcome="failed", body=b, status=503) for i, b in enumerate(bodies)]
                                + [log_row("r0", outcome="failed", body=bodies[0], status=503)], LOG_DDL)
    got = sorted((r["error_code"] or 0, r["error_message"] or "", r["recipients"])
                 for r in dm.failure_breakdown(log).collect())
    assert got == [(0, "", 3), (503, "unavailable", 2)]


def test_retry_backlog(spark):
    log = spark.createDataFrame(
        [log_row("a", "failed", batch=1), log_row("a", "failed", batch=2, day=dt.date(2025, 1, 2)),
         log_row("b", "failed"), log_row("b", "sent", day=dt.date(2025, 1, 3)), log_row("c", "skipped"),
         log_row(None, "failed")], LOG_DDL)
    got = {r["renter_id"]: r["failures"] for r in dm.retry_backlog(log).collect()}
    assert got == {"a": 2}


def test_delivery_rates_normalise_status(spark):
    export = spark.createDataFrame(
        [("m1", "c", "a", "DELIVERED", t(6)), ("m2", "c", "b", " delivered", t(7)), ("m3", "c", "c", "expired", t(8)),
         ("m4", "c", "d", "bounced", t(9)), ("m4", "c", "d", "bounced", t(9))],
        "message_id STRING, campaign_id STRING, renter_id STRING, status STRING, reported_at TIMESTAMP")
    row = dm.provider_delivery_rates(export).first()
    assert (row["messages"], row["delivered"], row["expired"], row["other"]) == (4, 2, 1, 1)
    assert row["delivered_rate"] == 0.5


BATCH_DDL = ("batch_id BIGINT, campaign_id STRING, run_id STRING, batch_index INT, batch_size INT, status_code INT, "
             "attempts INT, elapsed_ms DOUBLE, error_type STRING, error STRING, failed_ids ARRAY<STRING>, "
             "sent_at TIMESTAMP")


def brute_streaks(rows, n=5):
    by_run = {}
    for r in rows:
        by_run.setdefault(r[2], []).append(r)
    found = set()
    for run, batches in by_run.items():
        batches.sort(key=lambda r: (r[11], r[0]))
        streak = []
        for r in batches + [None]:
            if r is not None and not (r[5] is not None and 200 <= r[5] <= 299):
                streak.append(r)
                continue
            if len(streak) >= n:
                found.add((run, streak[0][1], streak[0][11], streak[-1][11], len(streak), streak[0][0]))
            streak = []
    return found


def test_outage_streaks_across_ranges_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = []
    for i in range(1500):
        run = "hot" if i % 3 else f"r{i % 4}"
        status = rnd.choice([200, 200, 503, 500, 429, None])
        rows.append((i, "c" if run == "hot" else "d", run, i, 100, status, 1, 1.0, None, None, None,
                     t(0) + dt.timedelta(seconds=rnd.randrange(900))))
    got = {(r[0], r[1], r[2].replace(tzinfo=UTC), r[3].replace(tzinfo=UTC), r[4], r[5])
           for r in dm.outage_streaks(spark.createDataFrame(rows, BATCH_DDL).repartition(5)).collect()}
    assert got == brute_streaks(rows) and any(r[0] == "hot" for r in got)


def test_running_count_is_exact_on_any_number_of_ranges(spark):
    from audience_engine.operators.planning import running_count
    import random
    rnd = random.Random(3)
    rows = [(i, rnd.choice([True, False, None])) for i in range(400)]
    df = spark.createDataFrame(rows, "k INT, f BOOLEAN").repartition(3)
    expected, total = {}, 0
    for k, f in rows:
        total += bool(f)
        expected[k] = total
    for ranges in (1, 6, 37):
        got = {r["k"]: r["c"] for r in running_count(df, [F.col("k")], F.col("f"), "c", ranges).collect()}
        assert got == expected
