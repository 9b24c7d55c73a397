"""Scheduler-run health: durations, deadline misses and concurrent runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where
from audience_engine.functions.time import SECONDS_PER_DAY, utc_date

MICROS = 1_000_000


def duration_seconds(start: str, end: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(float(MICROS))


def run_durations(
    dag_runs: DataFrame, *, percentile: float = 0.95, warn_seconds: float = 7200.0,
    sla_seconds: float = 10800.0,
) -> DataFrame:
    """Per campaign: finished tries, exact p95 duration (linear interpolation),
    tries over the SLA, and whether p95 crosses the warning line."""
    finished = dag_runs.where(F.col("ended_at").isNotNull()).select(
        "campaign_id", duration_seconds("started_at", "ended_at").alias("_d")
    )
    agg = finished.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.percentile("_d", percentile).alias("p95_seconds"),
        count_where(F.col("_d") > F.lit(sla_seconds)).alias("over_sla"),
    )
    return agg.withColumn("warn", F.col("p95_seconds") > F.lit(warn_seconds))


def deadline(run_date: str, hour: int = 8):
    """``run_date`` at ``hour`` UTC."""
    return F.timestamp_seconds(F.unix_date(F.col(run_date)).cast("bigint") * SECONDS_PER_DAY + hour * 3600)


def sla_misses(dag_runs: DataFrame, deadline_hour: int = 8) -> DataFrame:
    """Tries that ended after ``run_date`` at ``deadline_hour`` UTC, or never ended."""
    due = deadline("run_date", deadline_hour)
    late = dag_runs.where(F.col("ended_at").isNull() | (F.col("ended_at") > due))
    minutes = F.floor(
        (F.unix_micros(F.col("ended_at")) - F.unix_micros(due)) / F.lit(60.0 * MICROS)
    ).cast("bigint")
    return late.select("run_id", "try_number", "campaign_id", "run_date", "state",
                       minutes.alias("minutes_late"))


def overlapping_runs(dag_runs: DataFrame) -> DataFrame:
    """Pairs of tries of one campaign that were active at the same time.

    A try is active on ``[started_at, ended_at)``; a NULL end never ends.
    Rather than comparing every pair of a campaign's tries, each try is
    copied to the UTC days it covers and joined with the tries that *start*
    on such a day. A pair is found once, on the day the later one starts.
    Tries that never end cover the days up to the campaign's last start.
    """
    runs = dag_runs.select("campaign_id", "run_id", "try_number", "started_at", "ended_at").where(
        F.col("started_at").isNotNull()
    )
    # A try that ends at or before its start covers no day; it can still be
    # the later side of a pair, which is found on its own start day.
    spans = runs.where(F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at")))
    last_start = runs.groupBy("campaign_id").agg(F.max("started_at").alias("_last_start"))
    last_active = F.when(
        F.col("ended_at").isNotNull(), F.col("ended_at") - F.expr("INTERVAL 1 MICROSECOND")
    ).otherwise(F.col("_last_start"))
    covering = spans.join(last_start, "campaign_id").select(
        "campaign_id",
        F.col("run_id").alias("a_run"),
        F.col("try_number").alias("a_try"),
        F.col("started_at").alias("a_start"),
        F.col("ended_at").alias("a_end"),
        F.explode(F.sequence(utc_date("started_at"), utc_date(last_active))).alias("_day"),
    )
    starting = runs.select(
        F.col("campaign_id").alias("b_campaign"),
        F.col("run_id").alias("b_run"),
        F.col("try_number").alias("b_try"),
        F.col("started_at").alias("b_start"),
        F.col("ended_at").alias("b_end"),
        utc_date("started_at").alias("b_day"),
    )
    a_first = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start"))
        & (
            (F.col("a_run") < F.col("b_run"))
            | ((F.col("a_run") == F.col("b_run")) & (F.col("a_try") < F.col("b_try")))
        )
    )
    cond = (
        (F.col("campaign_id") == F.col("b_campaign"))
        & (F.col("_day") == F.col("b_day"))
        & a_first
        & (F.col("a_end").isNull() | (F.col("b_start") < F.col("a_end")))
        & (F.col("b_end").isNull() | (F.col("a_start") < F.col("b_end")))
    )
    return covering.join(starting, cond, "inner").select(
        "campaign_id",
        F.col("a_run").alias("run_id"),
        F.col("a_try").alias("try_number"),
        F.col("b_run").alias("other_run_id"),
        F.col("b_try").alias("other_try_number"),
        F.col("b_start").alias("overlap_start"),
    )
