"""Campaign lift on a few renters. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from frames import spark_rows
from rows import frame, searches, ts

from audience_engine.operators.lift import campaign_lift


def sent(campaign, renter, day, outcome="sent"):
    return dict(campaign_id=campaign, renter_id=renter, run_date=dt.date(2025, 4, day), outcome=outcome, run_id="x",
                sent_at=ts(2025, 4, day, 6))


def applied(renter, at):
    return searches(renter, 1, at, "application_start")


def lift(spark, log, activity, last="2025-05-31"):
    return spark_rows(campaign_lift(frame(spark, "delivery_log", log), frame(spark, "renter_activity", activity), last))


def test_contacts_are_compared_with_renters_left_alone(spark):
    activity = [e for r in "abcd" for e in searches(r)] + searches("e", 4)
    activity += applied("a", ts(2025, 5, 28, 23)) + applied("b", ts(2025, 4, 30)) + applied("c", ts(2025, 4, 29, 23))
    log = [sent("one", "a", 29), sent("one", "a", 29), sent("one", "a", 30), sent("one", "e", 29),
           sent("two", "d", 20), sent("two", "b", 20, "failed"), sent("one", "nobody", 29)]
    # On the 29th, b and c are a's peers: b applies from the 30th on, c too early. e has no peer with
    # four searches. On the 20th, both of d's peers apply within 30 days, but d doesn't.
    assert lift(spark, log, activity) == [("one", 2, 1, 1, 0.5, 2.0), ("two", 1, 1, 0, 1.0, 0.0)]
    assert lift(spark, log, activity, "2025-04-28") == [("two", 1, 1, 0, 1.0, 0.0)]


def test_without_peers_there_is_no_lift(spark):
    assert lift(spark, [sent("one", "a", 29)], searches("a")) == [("one", 1, 0, 0, 0.0, None)]
    assert lift(spark, [], searches("a")) == []
