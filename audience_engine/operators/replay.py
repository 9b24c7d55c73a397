"""Replaying a new campaign's daily runs over past dates.

A day's size verdict depends on the days before it that passed, and who is still unsent depends on
the days that sent. All days' audiences come from one job. The verdicts then need only one number
a day, and a renter is sent on the first day that passed and has them in its audience.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.time import date_lit

REPLAY_DDL = ("run_date DATE, audience_size BIGINT, baseline DOUBLE, verdict STRING, total_sent BIGINT, "
              "total_skipped BIGINT, sent_to_date BIGINT")


def replayed_verdicts(sizes: dict[dt.date, int], first: dt.date, last: dt.date, *, multiplier: float = 2.0,
                      days: int = 14) -> list[tuple[dt.date, int, float | None, str]]:
    """Date, audience size, baseline and verdict of every date. Only dates that passed count
    towards later baselines."""
    rows, passed = [], {}
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        size = sizes.get(day, 0)
        before = [passed[d] for n in range(1, days + 1) if (d := day - dt.timedelta(days=n)) in passed]
        baseline = sum(before) / len(before) if before else None
        verdict = "empty" if not size else "anomaly" if baseline and size > multiplier * baseline else "ok"
        if verdict == "ok":
            passed[day] = size
        rows.append((day, size, baseline, verdict))
    return rows


def replay_campaign(members: DataFrame, first: dt.date, last: dt.date, *, multiplier: float = 2.0,
                    days: int = 14) -> DataFrame:
    """One row per date: audience size, baseline, verdict, and whom the run would have sent.

    ``members`` has ``run_date, renter_id`` for every audience row, and is read twice. Columns:
    ``run_date, audience_size, baseline, verdict, total_sent, total_skipped, sent_to_date``.
    """
    sizes = {r["run_date"]: r["count"] for r in members.groupBy("run_date").count().collect()}
    verdicts = replayed_verdicts(sizes, first, last, multiplier=multiplier, days=days)
    sending = [date_lit(day) for day, _, _, verdict in verdicts if verdict == "ok"]
    reached = members.where(F.col("run_date").isin(sending)).groupBy("renter_id").agg(F.min("run_date").alias("run_date"))
    sent = {r["run_date"]: r["count"] for r in reached.groupBy("run_date").count().collect()}
    rows, total = [], 0
    for day, size, baseline, verdict in verdicts:
        total += sent.get(day, 0)
        skipped = size - sent.get(day, 0) if verdict == "ok" else 0
        rows.append((day, size, baseline, verdict, sent.get(day, 0), skipped, total))
    return members.sparkSession.createDataFrame(rows, REPLAY_DDL)
