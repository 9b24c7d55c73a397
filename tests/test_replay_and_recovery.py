"""Replayed campaigns, recovered ledgers and the recipient table. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from rows import frame, ts

from audience_engine.operators import ledger, recipient_report
from audience_engine.operators.replay import replay_campaign
from audience_engine.plans import audience, campaign

DAY = dt.date(2025, 4, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_replay_carries_verdicts_and_sends_along(spark):
    audiences = {0: "ab", 1: "abc", 2: "abcdefgh", 4: "aad", 5: "xyz", 20: "abcdefghijk"}
    members = spark.createDataFrame([(day(n), r) for n, ids in audiences.items() for r in ids], "run_date DATE, renter_id STRING")
    rows = {r.run_date: tuple(r)[1:] for r in replay_campaign(members, day(0), day(20)).collect()}
    assert rows[day(0)] == (2, None, "ok", 2, 0, 2)
    assert rows[day(1)] == (3, 2.0, "ok", 1, 2, 3)
    assert rows[day(2)] == (8, 2.5, "anomaly", 0, 0, 3)
    assert rows[day(3)] == (0, 2.5, "empty", 0, 0, 3)
    assert rows[day(4)] == (3, 2.5, "ok", 1, 2, 4)
    assert rows[day(5)] == (3, 8 / 3, "ok", 3, 0, 7)
    assert rows[day(20)] == (11, None, "ok", 7, 4, 14)
    assert len(rows) == 21


def test_replay_equals_running_day_by_day(spark, sf_dir):
    first, last = dt.date(2025, 6, 18), dt.date(2025, 6, 27)
    sizes, sent, total = {}, set(), 0
    for n in range(10):
        today = first + dt.timedelta(days=n)
        ids = [r.renter_id for r in audience.scored_audience(spark, sf_dir, today).select("renter_id").collect()]
        baseline = sum(sizes.values()) / len(sizes) if sizes else None
        verdict = "empty" if not ids else "anomaly" if baseline and len(ids) > 2 * baseline else "ok"
        new = set(ids) - sent if verdict == "ok" else set()
        if verdict == "ok":
            sizes[today] = len(ids)
        sent |= new
        total += len(new)
        row = (today, len(ids), baseline, verdict, len(new), len(ids) - len(new) if verdict == "ok" else 0, total)
        if n == 0:
            found = iter(campaign.campaign_replay(spark, sf_dir, first, last).collect())
        assert tuple(next(found)) == row
    assert total


def test_every_trace_of_a_contact_counts_once(spark):
    pairs = lambda *rows: spark.createDataFrame(rows, "campaign_id STRING, renter_id STRING")
    found = ledger.contact_traces(pairs(("c", "a"), ("c", "b")), pairs(("c", "b"), ("c", "b"), ("d", "a")),
                                  pairs(("c", "B"), ("d", "a"), ("d", None)))
    assert sorted(map(tuple, found.collect())) == [
        ("c", "B", False, False, True), ("c", "a", True, False, False), ("c", "b", True, True, False),
        ("d", "a", False, True, True),
    ]


def test_recovery_completes_the_stored_ledger(spark, sf_dir, scratch):
    recorded = {tuple(r) for r in campaign.record_sent_ledger(spark, sf_dir).collect()}
    for _ in range(2):
        traces = campaign.recover_sent_ledger(spark, sf_dir, scratch + "/ledger").collect()
        stored = [tuple(r) for r in ledger.read_ledger(spark, scratch + "/ledger").collect()]
        assert {(r.campaign_id, r.renter_id) for r in traces if r.in_ledger} == recorded
        assert sorted(stored) == sorted((r.campaign_id, r.renter_id) for r in traces) and len(stored) > len(recorded)


def log_row(run_date, renter, outcome, minute, batch=1, run="run"):
    return dict(campaign_id="c", run_date=run_date, run_id=run, batch_id=batch, renter_id=renter, outcome=outcome,
                sent_at=ts(2025, 4, 1, 9, minute))


def test_the_recipient_table_is_the_same_however_the_log_arrives(spark, scratch):
    log = [
        log_row(day(0), "a", "skipped", 1, None), log_row(day(0), "a", "failed", 2), log_row(day(0), "a", "sent", 4, 9),
        log_row(day(0), "a", "sent", 3, None, "z"), log_row(day(0), "a", "sent", 3, 5, "y"), log_row(day(0), "b", "failed", 1),
        log_row(day(1), "a", "skipped", 1, None), log_row(day(1), None, "sent", 1), log_row(day(1), "b", "bounced", 1),
    ]
    expected = [
        (day(0), "a", "sent", "y", 5), (day(0), "b", "failed", "run", 1), (day(1), "a", "skipped", "run", None),
    ]
    loads = {"whole": [log], "repeated": [log, log], "split": [log[4:6], log[:2], log[6:], log[2:4], log[:1]]}
    for name, parts in loads.items():
        for part in parts:
            table = recipient_report.merge_log(frame(spark, "delivery_log", part), f"{scratch}/{name}")
        rows = [(r.run_date, r.renter_id, r.outcome, r.run_id, r.batch_id) for r in table.collect()]
        assert sorted(rows, key=str) == sorted(expected, key=str)


def test_a_load_leaves_other_dates_alone(spark, scratch):
    recipient_report.merge_log(frame(spark, "delivery_log", [log_row(day(n), "a", "sent", 1) for n in range(3)]), scratch)
    recipient_report.merge_log(frame(spark, "delivery_log", [log_row(day(1), "b", "sent", 1)]), scratch)
    files = recipient_report.read_report(spark, scratch).inputFiles()
    assert sorted(f.split("run_date=")[1][:10] for f in files if "/load=" in f).count("2025-04-01") == 1
    assert recipient_report.read_report(spark, scratch).count() == 4
