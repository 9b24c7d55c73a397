"""The daily unscored audience: eligible, recently active, unsuppressed people.

Eligibility has two halves that are computed apart and joined on the id:

* ``search_counts`` aggregates the activity table to one row per person
  before any join; the partial aggregation runs map-side, so one very busy
  account costs one row per task, not a hot shuffle partition.
* ``eligible_profiles`` is a pure filter over profiles; every predicate
  compares a column with a literal and pushes down into the scan.

``suppress`` removes anyone with any suppression row, as an anti join against
the distinct suppressed ids.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import non_empty
from audience_engine.functions.time import (
    as_date,
    date_lit,
    date_range_if_present,
    midnight,
    ts_lit,
    utc_date,
)

#: Contact column and consent flag for each delivery channel.
CHANNELS = {
    "sms": ("phone", "sms_consent"),
    "email": ("email", "email_consent"),
}

AUDIENCE_COLUMNS = ["renter_id", "email", "phone", "last_login", "search_count", "days_since_login"]


def search_counts(
    activity: DataFrame,
    run_date: dt.date | str,
    *,
    event_type: str = "search",
    lookback_days: int = 90,
    min_events: int = 3,
) -> DataFrame:
    """People with at least ``min_events`` events of ``event_type`` in the window.

    The window is half-open, ``[run_ts - lookback_days, run_ts)``: the run day
    itself never counts. Types match exactly (no trimming or case folding) and
    every row counts, repeats included. Columns: ``renter_id, search_count``.
    """
    run_ts = midnight(run_date)
    start = run_ts - dt.timedelta(days=lookback_days)
    d = as_date(run_date)
    return (
        activity.where(
            date_range_if_present(activity, "event_date", d - dt.timedelta(days=lookback_days),
                                  d - dt.timedelta(days=1))
            & (F.col("event_type") == F.lit(event_type))
            & F.col("renter_id").isNotNull()
            & (F.col("event_timestamp") >= ts_lit(start))
            & (F.col("event_timestamp") < ts_lit(run_ts))
        )
        .groupBy("renter_id")
        .agg(F.count(F.lit(1)).alias("search_count"))
        .where(F.col("search_count") >= F.lit(min_events))
    )


def eligibility_rules(
    run_date: dt.date | str,
    *,
    dormant_days: int = 30,
    status: str = "churned",
    channel: str = "sms",
) -> Column:
    """The profile rules of one channel as one predicate."""
    if channel not in CHANNELS:
        raise ValueError(f"unknown channel {channel!r}; expected one of {sorted(CHANNELS)}")
    contact, consent = CHANNELS[channel]
    run_ts = midnight(run_date)
    return (
        (F.col("subscription_status") == F.lit(status))
        & (F.col("last_login") < ts_lit(run_ts - dt.timedelta(days=dormant_days)))
        & non_empty(contact)
        & (F.col(consent) == F.lit(True))
        & (F.col("dnd_until").isNull() | (F.col("dnd_until") <= ts_lit(run_ts)))
    )


def eligible_profiles(
    profiles: DataFrame,
    run_date: dt.date | str,
    *,
    dormant_days: int = 30,
    status: str = "churned",
    channel: str = "sms",
) -> DataFrame:
    """Profile rows that pass the contact and eligibility rules on ``run_date``.

    Duplicate profile rows that pass each stay. Columns:
    ``renter_id, email, phone, last_login``.
    """
    rules = eligibility_rules(run_date, dormant_days=dormant_days, status=status, channel=channel)
    return profiles.where(rules).select("renter_id", "email", "phone", "last_login")


def suppress(df: DataFrame, suppression: DataFrame, key: str = "renter_id") -> DataFrame:
    """Drop rows whose ``key`` has any suppression row, whatever its reason or date."""
    suppressed = suppression.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(suppressed, key, "left_anti")


def days_since(ts: str, run_date: dt.date | str) -> Column:
    """Calendar-day boundaries from the UTC date of ``ts`` to ``run_date``."""
    return F.datediff(date_lit(as_date(run_date)), utc_date(ts)).cast("bigint")


def audience_rows(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    run_date: dt.date | str,
    *,
    channel: str = "sms",
    event_type: str = "search",
    lookback_days: int = 90,
    min_events: int = 3,
    dormant_days: int = 30,
    status: str = "churned",
) -> DataFrame:
    """The audience of ``run_date`` in no particular order (see ``audience``)."""
    counts = search_counts(
        activity, run_date, event_type=event_type, lookback_days=lookback_days, min_events=min_events
    )
    eligible = eligible_profiles(
        profiles, run_date, dormant_days=dormant_days, status=status, channel=channel
    )
    joined = eligible.join(counts, "renter_id", "inner")
    return suppress(joined, suppression).select(
        "renter_id",
        "email",
        "phone",
        "last_login",
        F.col("search_count").cast("bigint").alias("search_count"),
        days_since("last_login", run_date).alias("days_since_login"),
    )


def order_audience(df: DataFrame) -> DataFrame:
    """Sort by id; repeated profile rows of one id follow a fixed order too."""
    return df.orderBy(
        F.col("renter_id").asc(),
        F.col("last_login").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
        F.col("phone").asc_nulls_first(),
    )


def audience(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    run_date: dt.date | str,
    **options,
) -> DataFrame:
    """The daily unscored audience for one channel, ordered by ``renter_id``.

    Columns: ``renter_id, email, phone, last_login, search_count,
    days_since_login``. ``channel="email"`` checks the email address and
    email consent instead of the phone and SMS consent.
    """
    return order_audience(audience_rows(profiles, activity, suppression, run_date, **options))
