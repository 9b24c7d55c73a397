"""Audience sizes for a range of past run dates, in one job.

Looping over dates would build one plan per date and rescan every table each
time. Instead every eligibility rule is turned into the range of run dates on
which it holds:

* searches: a renter's 90-day count changes only on the day after an event
  (+count) and 91 days after it (-count). A running sum of those changes per
  renter gives the count on every run date as a set of date ranges; the
  ranges with at least ``min_events`` are kept. The window per renter holds
  at most two rows per distinct event day, however many events a busy
  account has, because events are pre-aggregated by day first.
* profiles: status, contact and consent do not depend on the date; the
  dormancy rule holds from ``date(last_login) + dormant_days + 1`` on and the
  do-not-disturb rule from the first midnight at or after ``dnd_until``.
* suppression does not depend on the date.

Each profile row overlaps its renter's search ranges in disjoint date ranges;
the audience size of a date is the number of ranges covering it, counted with
a +1/-1 difference array over the (small) calendar. Scored sizes join the
latest score of each renter and day to the ranges on the renter id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.columns import non_empty, usable_score
from audience_engine.functions.time import (
    as_date,
    date_lit,
    date_range_if_present,
    midnight,
    ts_lit,
    utc_date,
    utc_date_ceil,
)
from audience_engine.operators.audience import AUDIENCE_COLUMNS, CHANNELS, suppress
from audience_engine.operators.scoring import P, SCORE_COLUMNS, latest_per_key


def calendar(spark, first: dt.date, last: dt.date) -> DataFrame:
    """One row per date from ``first`` to ``last``: ``run_date``."""
    n = (last - first).days + 1
    return spark.range(n).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("run_date"))


def search_ranges(activity: DataFrame, first: dt.date, last: dt.date, *, event_type: str = "search",
                  lookback_days: int = 90, min_events: int = 3) -> DataFrame:
    """Date ranges ``[r_start, r_end]`` within ``[first, last]`` on which a
    renter has the same ``search_count`` of at least ``min_events`` in the trailing window."""
    daily = (
        activity.where(
            date_range_if_present(activity, "event_date", first - dt.timedelta(days=lookback_days),
                                  last - dt.timedelta(days=1))
            & (F.col("event_type") == F.lit(event_type))
            & F.col("renter_id").isNotNull()
            & (F.col("event_timestamp") >= ts_lit(midnight(first - dt.timedelta(days=lookback_days))))
            & (F.col("event_timestamp") < ts_lit(midnight(last)))
        )
        .groupBy("renter_id", utc_date("event_timestamp").alias("_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    changes = daily.select(
        "renter_id",
        F.explode(F.array(
            F.struct(F.date_add("_day", 1).alias("point"), F.col("_n").alias("delta")),
            F.struct(F.date_add("_day", lookback_days + 1).alias("point"), (-F.col("_n")).alias("delta")),
        )).alias("_c"),
    ).groupBy("renter_id", F.col("_c.point").alias("point")).agg(F.sum("_c.delta").alias("delta"))
    order = Window.partitionBy("renter_id").orderBy("point")
    running = changes.select(
        "renter_id",
        "point",
        F.sum("delta").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("_count"),
        F.lead("point").over(order).alias("_next"),
    )
    return (
        running.where((F.col("_count") >= F.lit(min_events)) & F.col("_next").isNotNull())
        .select(
            "renter_id",
            F.greatest(F.col("point"), date_lit(first)).alias("r_start"),
            F.least(F.date_sub("_next", 1), date_lit(last)).alias("r_end"),
            F.col("_count").alias("search_count"),
        )
        .where(F.col("r_start") <= F.col("r_end"))
    )


def profile_starts(profiles: DataFrame, *, channel: str = "sms", status: str = "churned",
                   dormant_days: int = 30, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each profile row passing the date-free rules, with the first run date
    on which the dormancy and do-not-disturb rules hold, ``p_start``, and the columns in ``keep``."""
    contact, consent = CHANNELS[channel]
    base = profiles.where(
        (F.col("subscription_status") == F.lit(status))
        & F.col("last_login").isNotNull()
        & non_empty(contact)
        & (F.col(consent) == F.lit(True))
        & F.col("renter_id").isNotNull()
    )
    login_ok = F.date_add(utc_date("last_login"), dormant_days + 1)
    dnd_ok = F.coalesce(utc_date_ceil("dnd_until"), login_ok)
    return base.select("renter_id", *keep, F.greatest(login_ok, dnd_ok).alias("p_start"))


def audience_ranges(profiles: DataFrame, activity: DataFrame, suppression: DataFrame, first: dt.date, last: dt.date,
                    *, channel: str = "sms", lookback_days: int = 90, min_events: int = 3,
                    dormant_days: int = 30) -> DataFrame:
    """``renter_id, o_start, o_end``: the run dates on which each profile row is in the audience."""
    ranges = search_ranges(activity, first, last, lookback_days=lookback_days, min_events=min_events)
    starts = suppress(profile_starts(profiles, channel=channel, dormant_days=dormant_days), suppression)
    return (
        starts.join(ranges, "renter_id")
        .select("renter_id", F.greatest("p_start", "r_start").alias("o_start"), F.col("r_end").alias("o_end"))
        .where(F.col("o_start") <= F.col("o_end"))
    )


def daily_audiences(profiles: DataFrame, activity: DataFrame, suppression: DataFrame, first: dt.date,
                    last: dt.date) -> DataFrame:
    """The SMS audience of every date from ``first`` to ``last``: ``run_date`` and the audience columns."""
    starts = suppress(profile_starts(profiles, keep=("email", "phone", "last_login")), suppression)
    held = starts.join(search_ranges(activity, first, last), "renter_id").withColumn(
        "_from", F.greatest("p_start", "r_start")
    )
    dated = held.where(F.col("_from") <= F.col("r_end")).withColumn(
        "run_date", F.explode(F.sequence("_from", "r_end"))
    )
    since = F.datediff("run_date", utc_date("last_login")).cast("bigint")
    return dated.withColumn("days_since_login", since).select("run_date", *AUDIENCE_COLUMNS)


def scored_members(ranges: DataFrame, scores: DataFrame, first: dt.date, last: dt.date, threshold: float) -> DataFrame:
    """``run_date, renter_id`` of every scored audience row from ``first`` to ``last``."""
    day_scores = scores.where(
        date_range_if_present(scores, "score_date", first, last)
        & (F.col("scored_at") >= ts_lit(midnight(first)))
        & (F.col("scored_at") < ts_lit(midnight(last + dt.timedelta(days=1))))
        & F.col("renter_id").isNotNull()
    ).select(*SCORE_COLUMNS, utc_date("scored_at").alias("run_date"))
    latest = latest_per_key(day_scores, ["renter_id", "run_date"]).where(
        usable_score(P) & (F.col(P) >= F.lit(float(threshold)))
    ).select("renter_id", "run_date")
    return (
        ranges.join(latest, "renter_id").where(F.col("run_date").between(F.col("o_start"), F.col("o_end")))
        .select("run_date", "renter_id")
    )


def audience_size_backfill(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    scores: DataFrame,
    first: dt.date | str,
    last: dt.date | str,
    threshold: float = 0.30,
    *,
    channel: str = "sms",
    lookback_days: int = 90,
    min_events: int = 3,
    dormant_days: int = 30,
) -> DataFrame:
    """``run_date, audience_rows, scored_rows`` for every date from ``first``
    to ``last``, each computed as that date's own audience."""
    f, l_ = as_date(first), as_date(last)
    if l_ < f:
        raise ValueError("last date is before first date")
    spark = profiles.sparkSession
    overlap = audience_ranges(profiles, activity, suppression, f, l_, channel=channel, lookback_days=lookback_days,
                              min_events=min_events, dormant_days=dormant_days)
    steps = overlap.select(
        F.explode(F.array(
            F.struct(F.col("o_start").alias("point"), F.lit(1).alias("delta")),
            F.struct(F.date_add("o_end", 1).alias("point"), F.lit(-1).alias("delta")),
        )).alias("_s")
    ).groupBy(F.col("_s.point").alias("run_date")).agg(F.sum("_s.delta").alias("delta"))
    days = calendar(spark, f, l_)
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    audience_rows = days.join(steps, "run_date", "left").select(
        "run_date", F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("bigint").alias("audience_rows")
    )
    scored = scored_members(overlap, scores, f, l_, threshold).groupBy("run_date").agg(
        F.count(F.lit(1)).alias("scored_rows")
    )
    return audience_rows.join(scored, "run_date", "left").select(
        "run_date", "audience_rows", F.coalesce("scored_rows", F.lit(0)).cast("bigint").alias("scored_rows")
    )
