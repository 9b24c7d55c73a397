"""When each segment's daily run starts, and with which audience, for many dates in one plan.

A run starts at the daily start hour, or later when the segment's scores land. If they have not
landed when the segment's waiting time is over, its policy for a missing model decides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import usable_score
from audience_engine.functions.time import date_lit, date_range_if_present, midnight, ts_lit, utc_date
from audience_engine.operators.scoring import P, SCORE_COLUMNS, latest_per_key
from audience_engine.operators.segments import (
    SEGMENT_AUDIENCE_COLUMNS,
    UNSCORED_TEMPLATE,
    _salted,
    valid_segments,
)

START_HOUR = 5
HOUR = 3_600_000_000
SEGMENT_DAY = ["run_date", "segment_id"]


def _between(scores: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Scores of the dates ``first`` to ``last``, with their ``run_date``."""
    return scores.where(
        date_range_if_present(scores, "score_date", first, last)
        & (F.col("scored_at") >= ts_lit(midnight(first)))
        & (F.col("scored_at") < ts_lit(midnight(last + dt.timedelta(days=1))))
    ).select(*SCORE_COLUMNS, utc_date("scored_at").alias("run_date"))


def _pins() -> Column:
    """A score counts for segments that pin its version and for those without a pin."""
    return F.explode(F.array(
        F.struct(F.lit(True).alias("_pinned"), F.col("model_version").alias("_pin")),
        F.struct(F.lit(False).alias("_pinned"), F.lit(None).cast("string").alias("_pin")),
    ))


def segment_starts(segments: DataFrame, score_tables: dict[str, DataFrame], first: dt.date,
                   last: dt.date) -> DataFrame:
    """The decision on every valid segment for each date from ``first`` to ``last``.

    ``action`` is ``send`` when the scores landed in time, else ``fail``, ``skip`` or
    ``fallback_unscored``; ``decided_at`` is the moment from which that is certain.
    """
    days = F.explode(F.sequence(date_lit(first), date_lit(last)))
    planned = valid_segments(segments).select(
        days.alias("run_date"), F.col("id").alias("segment_id"), "campaign_id", "table", "threshold",
        "freshness_sla", "on_model_missing", (F.col("sql_template") == UNSCORED_TEMPLATE).alias("unscored"),
        F.col("model_version_pin").isNotNull().alias("_pinned"), F.col("model_version_pin").alias("_pin"),
    )
    landed = None
    for table, scores in sorted(score_tables.items()):
        times = (
            _between(scores, first, last).groupBy("run_date", "model_version").agg(F.min("scored_at").alias("_at"))
            .select("run_date", "_at", _pins().alias("_k")).groupBy("run_date", "_k").agg(F.min("_at").alias("_at"))
            .select("run_date", F.lit(table).alias("table"), "_k.*", "_at")
        )
        landed = times if landed is None else landed.unionByName(times)
    p, s = planned.alias("p"), landed.alias("s")
    same = ((F.col("p.run_date") == F.col("s.run_date")) & (F.col("p.table") == F.col("s.table"))
            & (F.col("p._pinned") == F.col("s._pinned")) & F.col("p._pin").eqNullSafe(F.col("s._pin")))
    start = F.unix_date("run_date").cast("bigint") * 24 * HOUR + START_HOUR * HOUR
    timed = p.join(s, same, "left").select("p.*", "_at").select(
        "*", F.timestamp_micros(start).alias("_start"),
        F.timestamp_micros(start + (F.col("freshness_sla") * HOUR).cast("bigint")).alias("_deadline"),
    )
    ready = F.when(F.col("unscored"), F.col("_start")).otherwise(F.col("_at"))
    in_time = F.coalesce(ready <= F.col("_deadline"), F.lit(False))
    late = F.when(F.col("on_model_missing") == "wait", "fail").otherwise(F.col("on_model_missing"))
    return timed.select(
        *SEGMENT_DAY, "campaign_id", F.when(in_time, "send").otherwise(late).alias("action"),
        F.when(in_time, F.greatest("_start", ready)).otherwise(F.col("_deadline")).alias("decided_at"),
        "table", "_pinned", "_pin", "threshold", "unscored",
    )


def started_audiences(starts: DataFrame, audiences: DataFrame, score_tables: dict[str, DataFrame],
                      first: dt.date, last: dt.date) -> DataFrame:
    """The audience of every started segment, by ``run_date``.

    ``starts`` comes from ``segment_starts`` and ``audiences`` holds the unscored audience of
    each date. Only scores that had landed when the segment started count. All segments with
    one pin start at one moment, so the latest scores are picked once per pin.
    """
    unscored = starts.where((F.col("action") == "fallback_unscored") | ((F.col("action") == "send") & F.col("unscored")))
    columns = ["run_date", *SEGMENT_AUDIENCE_COLUMNS]
    out = _salted(audiences, unscored.select(*SEGMENT_DAY, "campaign_id"), ["run_date"]).select(
        "*", F.lit(None).cast("double").alias(P), F.lit(None).cast("string").alias("model_version")
    ).select(*columns)
    pin = ["run_date", "_pinned", "_pin"]
    for table, scores in sorted(score_tables.items()):
        mine = starts.where((F.col("action") == "send") & ~F.col("unscored") & (F.col("table") == table))
        keyed = _between(scores, first, last).where(F.col("renter_id").isNotNull()).select("*", _pins().alias("_k"))
        k, m = keyed.select("run_date", *SCORE_COLUMNS, "_k.*").alias("k"), mine.select(*pin, "decided_at").distinct().alias("m")
        known = k.join(m, (F.col("k.run_date") == F.col("m.run_date")) & (F.col("k._pinned") == F.col("m._pinned"))
                       & F.col("k._pin").eqNullSafe(F.col("m._pin")) & (F.col("scored_at") <= F.col("decided_at")),
                       "left_semi")
        latest = latest_per_key(known, ["renter_id", *pin]).where(usable_score(P))
        rows = audiences.join(latest.drop("scored_at"), ["renter_id", "run_date"])
        met = _salted(rows, mine.select(*pin, "segment_id", "campaign_id", "threshold"), pin)
        out = out.unionByName(met.where(F.col(P) >= F.col("threshold")).select(*columns))
    return out
