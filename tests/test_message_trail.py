"""Message audits and score calibration, on rows around their limits. All rows are made up."""

from __future__ import annotations

import datetime as dt

from audience_engine.operators import calibration, message_trail
from rows import frame, score, suppression, ts

SENT = ts(2025, 4, 29, 10)


def delivery(renter_id="r_1", outcome="sent", batch_id=1, at=SENT):
    return dict(campaign_id="c", run_date=dt.date(2025, 4, 29), run_id="run", batch_id=batch_id,
                renter_id=renter_id, outcome=outcome, sent_at=at)


def message(message_id, renter_id="r_1", batch_id=1):
    return dict(message_id=message_id, campaign_id="c", run_id="run", batch_id=batch_id, renter_id=renter_id,
                accepted_at=SENT)


def export(message_id, status="delivered", renter_id="r_1"):
    return dict(message_id=message_id, campaign_id="c", renter_id=renter_id, status=status, reported_at=SENT)


def test_every_message_has_one_fate(spark):
    ours = [message("lost"), message("fine"), message("fine"), message("failed"), message("other")]
    theirs = [export("fine", " DELIVERED "), export("failed", "expired"), export("other", renter_id="r_2"),
              export("unknown")]
    out = message_trail.reconcile_messages(frame(spark, "message_log", ours), frame(spark, "provider_export", theirs))
    assert sorted((r.message_id, r.result) for r in out.collect()) == [
        ("failed", "undelivered"), ("fine", "delivered"), ("lost", "unreported"), ("other", "mismatch"),
        ("unknown", "unlogged")]


def test_lost_rows_and_rows_without_a_batch(spark):
    batch = lambda i, status: dict(batch_id=i, campaign_id="c", run_id="run", batch_size=5, status_code=status)
    batches = [batch(1, 200), batch(1, 200), batch(2, 200), batch(3, 503)]
    log = [delivery(), delivery(batch_id=9), delivery(batch_id=9), delivery("r_2", batch_id=9),
           delivery(batch_id=None), delivery(outcome="skipped", batch_id=None)]
    out = message_trail.delivery_log_gaps(
        frame(spark, "send_batches", batches), frame(spark, "delivery_log", log),
        frame(spark, "message_log", [message("m1"), message("m2", batch_id=8)]),
    )
    assert {(r.batch_id, r.gap, r.recipients) for r in out.collect()} == {
        (2, "no_recipients", 5), (2, "no_messages", 5), (3, "no_recipients", 5),
        (9, "recipients_without_batch", 2), (None, "recipients_without_batch", 1),
        (8, "messages_without_batch", 1)}


def test_only_sends_later_than_the_first_suppression_count(spark):
    later = SENT + dt.timedelta(seconds=1)
    log = [delivery(), delivery(at=later), delivery(at=later), delivery("r_2", at=later), delivery("r_1", "failed")]
    stops = [suppression(at=SENT), suppression(at=later, reason=None), suppression("r_2", at=None)]
    out = message_trail.sends_after_suppression(frame(spark, "delivery_log", log),
                                                frame(spark, "suppression_list", stops)).collect()
    assert [(r.renter_id, r.sends) for r in out] == [("r_1", 1)]


def test_conversions_by_score_band(spark):
    month = dt.timedelta(days=30)
    started = lambda who, at: dict(renter_id=who, event_type="application_start", event_timestamp=at)
    log = [delivery(f"r_{i}") for i in range(1, 6)]
    scores = [score("r_1", 0.3), score("r_2", 0.39), score("r_3", 0.3), score("r_4", None),
              score("r_5", 0.9, at=SENT + dt.timedelta(hours=1))]
    events = [started("r_1", SENT + month), started("r_2", SENT), started("r_3", SENT + month + dt.timedelta(seconds=1))]
    rows = calibration.score_calibration(frame(spark, "delivery_log", log), frame(spark, "renter_send_scores", scores),
                                         frame(spark, "renter_activity", events)).collect()
    assert [(r.band, r.contacts, r.conversions) for r in rows] == [(3, 3, 1)]
