"""What a campaign adds: conversions of contacted renters against those of their peers.

A contact's peers searched as often in the same window, and no campaign reached them around that
date. Everything about a renter that depends on the date (searches, sends near it, a conversion
after it) changes on a few days only, so a running sum over those days describes all dates at once.
Peers are then counted per date and search count, never listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.columns import ratio
from audience_engine.functions.time import as_date, date_lit, midnight, ts_lit, utc_date


def _spans(days: DataFrame, kind: str, begin: int, end: int, amount: str | None = None) -> DataFrame:
    """Steps that add a row's amount to ``kind`` from ``begin`` days after its date until ``end`` days after."""
    n = F.col(amount) if amount else F.lit(1).cast("bigint")
    steps = F.explode(F.array(F.struct(F.date_add("day", begin).alias("point"), n.alias("n")),
                              F.struct(F.date_add("day", end).alias("point"), (-n).alias("n"))))
    columns = [(F.col("_s.n") if c == kind else F.lit(0).cast("bigint")).alias(c) for c in ("searches", "sends", "later")]
    return days.select("renter_id", steps.alias("_s")).select("renter_id", "_s.point", *columns)


def renter_states(delivery_log: DataFrame, activity: DataFrame, last: dt.date, *, event_type: str, days: int,
                  apart: int, lookback_days: int = 90, min_events: int = 3) -> DataFrame:
    """Date ranges ``[point, until)`` on which an active renter's ``search_count``, ``contacted``
    (a send within ``apart`` days) and ``converts`` (an event in the ``days`` after) stay the same."""
    daily = (
        activity.where(F.col("event_type").isin("search", event_type) & F.col("renter_id").isNotNull()
                       & (F.col("event_timestamp") < ts_lit(midnight(last + dt.timedelta(days=days + 1)))))
        .groupBy("renter_id", utc_date("event_timestamp").alias("day"))
        .agg(F.count_if(F.col("event_type") == "search").alias("n"),
             F.count_if(F.col("event_type") == event_type).alias("events"))
    )
    sent = delivery_log.where(
        (F.col("outcome") == "sent") & F.col("renter_id").isNotNull()
        & (F.col("run_date") <= date_lit(last + dt.timedelta(days=apart)))
    ).select("renter_id", F.col("run_date").alias("day")).distinct()
    steps = (
        _spans(daily.where("n > 0"), "searches", 1, lookback_days + 1, "n")
        .unionByName(_spans(daily.where("events > 0"), "later", -days, 0))
        .unionByName(_spans(sent, "sends", -apart, apart + 1))
        .groupBy("renter_id", "point").agg(*[F.sum(c).alias(c) for c in ("searches", "sends", "later")])
    )
    order = Window.partitionBy("renter_id").orderBy("point")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "renter_id", "point", F.lead("point").over(order).alias("until"),
        F.sum("searches").over(so_far).alias("search_count"), (F.sum("sends").over(so_far) > 0).alias("contacted"),
        (F.sum("later").over(so_far) > 0).cast("bigint").alias("converts"),
    ).where(F.col("search_count") >= min_events)


def campaign_lift(delivery_log: DataFrame, activity: DataFrame, last_run_date: dt.date | str, *,
                  event_type: str = "application_start", days: int = 30, apart: int = 30) -> DataFrame:
    """``contacts, matched, conversions, expected_conversions, lift`` per campaign.

    A renter is a contact on the first date a campaign was sent to them, if that is at most
    ``last_run_date`` and they were searching then. A conversion is an event from the next day
    on, for ``days`` days. Expected conversions add up the share of each contact's peers that
    convert; contacts without peers are left out of both. A lift above 1 means that contact helps.
    """
    last = as_date(last_run_date)
    states = renter_states(delivery_log, activity, last, event_type=event_type, days=days, apart=apart)
    # One row per date and search count at most.
    order = Window.partitionBy("search_count").orderBy("point")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    peers = (
        states.where(~F.col("contacted"))
        .select("search_count", F.explode(F.array(
            F.struct("point", F.lit(1).alias("n"), "converts"),
            F.struct(F.col("until").alias("point"), F.lit(-1).alias("n"), (-F.col("converts")).alias("converts")),
        )).alias("_s"))
        .groupBy("search_count", "_s.point").agg(F.sum("_s.n").alias("n"), F.sum("_s.converts").alias("converts"))
        .select("search_count", "point", F.lead("point").over(order).alias("until"),
                F.sum("n").over(so_far).alias("peers"), F.sum("converts").over(so_far).alias("converting"))
        .where("peers > 0")
    )
    first = (
        delivery_log.where((F.col("outcome") == "sent") & F.col("renter_id").isNotNull()
                           & (F.col("run_date") <= date_lit(last)))
        .groupBy("campaign_id", "renter_id").agg(F.min("run_date").alias("run_date"))
    )
    during = (F.col("run_date") >= F.col("point")) & (F.col("run_date") < F.col("until"))
    contacts = (
        first.join(states, "renter_id").where(during)
        .groupBy("campaign_id", "run_date", "search_count")
        .agg(F.count(F.lit(1)).alias("contacts"), F.sum("converts").alias("converted"))
    )
    c, p = contacts.alias("c"), peers.alias("p")
    met = c.join(p, (F.col("c.search_count") == F.col("p.search_count")) & during, "left")
    matched = F.col("peers").isNotNull()
    total = lambda n: F.coalesce(F.sum(F.when(matched, n)), F.lit(0))
    return met.groupBy("campaign_id").agg(
        F.sum("contacts").alias("contacts"), total(F.col("contacts")).alias("matched"),
        total(F.col("converted")).alias("conversions"),
        total(F.col("contacts") * F.col("converting") / F.col("peers")).cast("double").alias("expected_conversions"),
    ).withColumn("lift", ratio(F.col("conversions"), F.col("expected_conversions")))
