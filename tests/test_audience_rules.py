"""Eligibility, window and score rules of the daily audience on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from audience_engine.operators import audience as aud
from audience_engine.operators import scoring
from rows import RUN_DATE, frame, profile, score, searches, suppression, ts


def build(spark, profiles, activity, sup=(), run_date=RUN_DATE, channel="sms"):
    return aud.audience(frame(spark, "renter_profiles", profiles), frame(spark, "renter_activity", activity),
                        frame(spark, "suppression_list", list(sup)), run_date, channel=channel)


def ids(df):
    return [r["renter_id"] for r in df.collect()]


def test_columns_and_counts(spark):
    out = build(spark, [profile()], searches(n=5))
    assert out.columns == aud.AUDIENCE_COLUMNS
    row = out.collect()[0]
    assert (row["search_count"], row["days_since_login"]) == (5, 104)


def test_days_since_login_follows_run_date(spark):
    out = build(spark, [profile()], searches(n=3, start=ts(2025, 4, 20, 12)), run_date=dt.date(2025, 5, 30))
    assert out.collect()[0]["days_since_login"] == 135


@pytest.mark.parametrize("status,kept", [("churned", True), ("active", False), ("never_subscribed", False),
                                         ("Churned", False), ("churned ", False), (None, False)])
def test_status_must_match_exactly(spark, status, kept):
    assert ids(build(spark, [profile(subscription_status=status)], searches())) == (["r_1"] if kept else [])


def test_dormancy_boundary(spark):
    profiles = [profile("r_a", last_login=ts(2025, 3, 30)), profile("r_b", last_login=ts(2025, 3, 29)),
                profile("r_c", last_login=ts(2025, 3, 29, 23, 59, 59)), profile("r_d", last_login=None)]
    activity = searches("r_a") + searches("r_b") + searches("r_c") + searches("r_d")
    assert ids(build(spark, profiles, activity)) == ["r_b", "r_c"]


def test_contact_and_consent(spark):
    profiles = [profile("r_a", phone=None), profile("r_b", phone=""), profile("r_c", phone=" "),
                profile("r_d", sms_consent=False), profile("r_e", sms_consent=None), profile("r_f")]
    activity = sum((searches(r) for r in ["r_a", "r_b", "r_c", "r_d", "r_e", "r_f"]), [])
    assert ids(build(spark, profiles, activity)) == ["r_c", "r_f"]


def test_email_channel_uses_email_rules(spark):
    profiles = [profile("r_a", email=None), profile("r_b", email=""), profile("r_c", email_consent=False),
                profile("r_d", phone=None, sms_consent=False)]
    activity = sum((searches(r) for r in ["r_a", "r_b", "r_c", "r_d"]), [])
    assert ids(build(spark, profiles, activity, channel="email")) == ["r_d"]


def test_do_not_disturb(spark):
    profiles = [profile("r_a", dnd_until=ts(2099, 1, 1)), profile("r_b", dnd_until=ts(2024, 1, 1)),
                profile("r_c", dnd_until=None), profile("r_d", dnd_until=ts(2025, 4, 29)),
                profile("r_e", dnd_until=ts(2025, 4, 29, 0, 0, 1))]
    activity = sum((searches(r) for r in ["r_a", "r_b", "r_c", "r_d", "r_e"]), [])
    assert ids(build(spark, profiles, activity)) == ["r_b", "r_c", "r_d"]


def test_suppression_any_reason_and_null_ids(spark):
    profiles = [profile("r_a"), profile("r_b"), profile("r_c")]
    activity = searches("r_a") + searches("r_b") + searches("r_c")
    sup = [suppression("r_a"), suppression("r_b", "bounced"), suppression(None), suppression("r_a"),
           suppression("r_zz")]
    assert ids(build(spark, profiles, activity, sup)) == ["r_c"]


def test_search_threshold_and_type(spark):
    profiles = [profile(r) for r in ["r_0", "r_2", "r_3", "r_10", "r_pv"]]
    activity = (searches("r_2", 2) + searches("r_3", 3) + searches("r_10", 10) + searches("r_pv", 2)
                + searches("r_pv", 5, event_type="page_view") + searches("r_pv", 2, event_type="Search"))
    assert ids(build(spark, profiles, activity)) == ["r_10", "r_3"]


def test_window_edges(spark):
    run_ts = ts(2025, 4, 29)
    at_start = [dict(searches()[0], event_timestamp=run_ts - dt.timedelta(days=90))]
    at_end = [dict(searches()[0], event_timestamp=run_ts)]
    old = searches(n=5, start=ts(2024, 6, 1))
    two_recent = searches(n=2)
    assert ids(build(spark, [profile()], two_recent + at_start)) == ["r_1"]
    assert ids(build(spark, [profile()], two_recent + at_end)) == []
    assert ids(build(spark, [profile()], two_recent + old)) == []


def test_repeated_events_count_and_duplicate_profiles_stay(spark):
    activity = searches(n=2) + searches(n=1)
    out = build(spark, [profile(), profile(last_login=ts(2025, 1, 20))], activity).collect()
    assert [r["search_count"] for r in out] == [3, 3]


def test_rerun_gives_same_order(spark):
    profiles = [profile(f"r_{i}") for i in range(7, 0, -1)]
    activity = sum((searches(f"r_{i}") for i in range(1, 8)), [])
    first, second = ids(build(spark, profiles, activity)), ids(build(spark, profiles, activity))
    assert first == second == sorted(first)


def scored(spark, scores, profiles=None, threshold=0.30):
    profiles = profiles or [profile()]
    activity = sum((searches(p["renter_id"]) for p in profiles), [])
    a = aud.audience_rows(frame(spark, "renter_profiles", profiles), frame(spark, "renter_activity", activity),
                          frame(spark, "suppression_list", []), RUN_DATE)
    latest = scoring.latest_scores(frame(spark, "renter_send_scores", scores), RUN_DATE)
    return scoring.scored_audience(a, latest, threshold)


def test_scored_columns(spark):
    assert scored(spark, [score()]).columns == scoring.SCORED_AUDIENCE_COLUMNS


def test_threshold_is_inclusive(spark):
    profiles = [profile(r) for r in ["r_a", "r_b", "r_c", "r_d"]]
    scores = [score("r_a", 0.85), score("r_b", 0.31), score("r_c", 0.29), score("r_d", 0.30)]
    assert ids(scored(spark, scores, profiles)) == ["r_a", "r_b", "r_d"]


def test_missing_and_stale_scores(spark):
    profiles = [profile("r_a"), profile("r_b")]
    scores = [score("r_b", 0.95, at=ts(2025, 4, 28, 4))]
    assert ids(scored(spark, scores, profiles)) == []
    assert ids(scored(spark, [], profiles)) == []


def test_latest_score_of_the_day_wins(spark):
    out = scored(spark, [score(p=0.10, version="v1", at=ts(2025, 4, 29, 2)),
                         score(p=0.95, version="v2", at=ts(2025, 4, 29, 10))]).collect()
    assert [(r["predicted_conversion_probability"], r["model_version"]) for r in out] == [(0.95, "v2")]


@pytest.mark.parametrize("late", [0.05, None, math.nan])
def test_later_unusable_score_hides_earlier_high(spark, late):
    out = scored(spark, [score(p=0.9, at=ts(2025, 4, 29, 2)), score(p=late, at=ts(2025, 4, 29, 9))])
    assert ids(out) == []


def test_same_instant_tie_takes_higher_score(spark):
    latest = scoring.latest_scores(frame(spark, "renter_send_scores", [
        score(p=0.4, version="v1"), score(p=0.7, version="v1"), score(p=math.nan, version="v9"),
        score(p=None, version="v9")]), RUN_DATE).collect()
    assert [r["predicted_conversion_probability"] for r in latest] == [0.7]


def test_pin_and_cutoff_apply_before_pick(spark):
    scores = frame(spark, "renter_send_scores", [score(p=0.4, version="v3", at=ts(2025, 4, 29, 3)),
                                                  score(p=0.9, version="v2", at=ts(2025, 4, 29, 9))])
    pinned = scoring.latest_scores(scores, RUN_DATE, model_version="v3").collect()
    as_of = scoring.latest_scores(scores, RUN_DATE, cutoff=ts(2025, 4, 29, 6)).collect()
    assert [r["model_version"] for r in pinned] == ["v3"]
    assert [r["predicted_conversion_probability"] for r in as_of] == [0.4]


def test_active_subscriber_excluded_even_with_high_score(spark):
    assert ids(scored(spark, [score(p=0.99)], [profile(subscription_status="active")])) == []


def test_send_order(spark):
    profiles = [profile(r) for r in ["r_a", "r_b", "r_c"]]
    out = scored(spark, [score("r_a", 0.40), score("r_b", 0.90), score("r_c", 0.65)], profiles).collect()
    assert [r["predicted_conversion_probability"] for r in out] == [0.90, 0.65, 0.40]


@pytest.mark.parametrize("t", [0.0, 0.2, 0.5, 0.8])
def test_raising_threshold_never_adds_rows(spark, sf_dir, t):
    from audience_engine.plans.audience import scored_audience
    low = {tuple(r) for r in scored_audience(spark, sf_dir, threshold=t).collect()}
    high = {tuple(r) for r in scored_audience(spark, sf_dir, threshold=t + 0.1).collect()}
    assert high <= low
