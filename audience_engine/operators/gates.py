"""Gates that stop a run: score freshness and audience size.

The gates return one small verdict row; only that row ever needs to reach
the Spark driver. The size gate compares today's audience size with the mean
size of the campaign's previous days in the run history: missing days are
absent rather than zero, a NULL or zero baseline disables the check, exactly
``multiplier`` times the baseline passes, and a drop is never flagged (the
anomaly report covers drops).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where
from audience_engine.functions.time import as_date, date_lit, date_range_if_present, day_number, on_day

VERDICTS = ("ok", "empty", "anomaly")


def score_freshness(scores: DataFrame, run_date: dt.date | str, min_rows: int = 1) -> DataFrame:
    """Whether the scores of ``run_date`` have landed: one row
    ``run_date, latest_scored_at, n_rows, is_fresh``."""
    d = as_date(run_date)
    landed = date_range_if_present(scores, "score_date", d, d) & on_day("scored_at", d)
    day = scores.where(landed).select("scored_at")
    return day.agg(
        F.max("scored_at").alias("latest_scored_at"), F.count(F.lit(1)).alias("n_rows")
    ).select(
        date_lit(run_date).alias("run_date"),
        "latest_scored_at",
        "n_rows",
        (F.col("n_rows") >= F.lit(min_rows)).alias("is_fresh"),
    )


def size_verdict(size: Column, baseline: Column, multiplier: float = 2.0) -> Column:
    """``empty`` for 0; ``anomaly`` above ``multiplier`` times a non-zero baseline; else ``ok``."""
    return (
        F.when(size == 0, F.lit("empty"))
        .when(
            baseline.isNotNull()
            & (baseline != 0)
            & (size.cast("double") > F.lit(float(multiplier)) * baseline),
            F.lit("anomaly"),
        )
        .otherwise(F.lit("ok"))
    )


def audience_size_gate(
    audience: DataFrame,
    history: DataFrame,
    campaign_id: str | None,
    run_date: dt.date | str,
    *,
    multiplier: float = 2.0,
    days: int = 14,
) -> DataFrame:
    """One row ``campaign_id, run_date, audience_size, baseline, verdict``.

    The baseline is the mean ``audience_size`` of the campaign's history rows
    dated from ``days`` days before ``run_date`` to the day before.
    ``campaign_id=None`` pools all campaigns. Both inputs feed one aggregation
    over their union, so the verdict needs no join.
    """
    d = as_date(run_date)
    past = history.where(
        F.col("run_date").between(date_lit(d - dt.timedelta(days=days)), date_lit(d - dt.timedelta(days=1)))
    )
    if campaign_id is not None:
        past = past.where(F.col("campaign_id") == F.lit(campaign_id))
    sized = audience.select(F.lit(1).alias("_today"), F.lit(None).cast("bigint").alias("_size"))
    prior = past.select(F.lit(0).alias("_today"), F.col("audience_size").cast("bigint").alias("_size"))
    agg = sized.unionByName(prior).agg(
        F.sum("_today").alias("audience_size"), F.avg("_size").alias("baseline")
    )
    size = F.coalesce(F.col("audience_size"), F.lit(0)).cast("bigint")
    return agg.select(
        F.lit(campaign_id).cast("string").alias("campaign_id"),
        date_lit(d).alias("run_date"),
        size.alias("audience_size"),
        F.col("baseline").cast("double").alias("baseline"),
        size_verdict(size, F.col("baseline"), multiplier).alias("verdict"),
    )


def trailing(days_before: int, days_until: int = 0, key: str = "campaign_id") -> Window:
    """Rows of the same ``key`` dated ``days_before`` to ``days_until`` days
    before the current row (negative offsets, inclusive), by calendar day."""
    return (
        Window.partitionBy(key)
        .orderBy(day_number("run_date"))
        .rangeBetween(-days_before, -days_until if days_until else 0)
    )


def validate_history(history: DataFrame, *, multiplier: float = 2.0, days: int = 14) -> DataFrame:
    """The size gate replayed for every history row in one pass.

    Columns: ``campaign_id, run_date, audience_size, baseline, verdict``.
    """
    frame = trailing(days, 1)
    baseline = F.avg(F.col("audience_size").cast("double")).over(frame)
    return history.select(
        "campaign_id", "run_date", F.col("audience_size").cast("bigint").alias("audience_size"),
        baseline.alias("baseline"),
    ).withColumn("verdict", size_verdict(F.col("audience_size"), F.col("baseline"), multiplier))


def audience_anomalies(
    history: DataFrame, *, days: int = 14, warn_sigma: float = 2.0, page_sigma: float = 3.0
) -> DataFrame:
    """Audience sizes far from the trailing mean, in either direction.

    z is the distance from the mean of the previous ``days`` days in sample
    standard deviations, NULL when fewer than two prior rows or no spread.
    Columns: ``campaign_id, run_date, audience_size, baseline_mean,
    baseline_sd, z, level``.
    """
    frame = trailing(days, 1)
    size = F.col("audience_size").cast("double")
    out = history.select(
        "campaign_id",
        "run_date",
        F.col("audience_size").cast("bigint").alias("audience_size"),
        F.avg(size).over(frame).alias("baseline_mean"),
        F.stddev_samp(size).over(frame).alias("baseline_sd"),
    )
    sd = F.col("baseline_sd")
    z = F.when(sd.isNotNull() & (sd != 0), (F.col("audience_size") - F.col("baseline_mean")) / sd)
    out = out.withColumn("z", z)
    level = (
        F.when(F.abs("z") > F.lit(page_sigma), F.lit("page"))
        .when(F.abs("z") > F.lit(warn_sigma), F.lit("warn"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("level", level)


def completion_slo(history: DataFrame, *, days: int = 30, target: float = 0.99) -> DataFrame:
    """Send completion over the trailing ``days`` days (today included).

    ``ratio = sent / (sent + failed)``; skips are excluded. Columns:
    ``campaign_id, run_date, sent_30d, failed_30d, ratio, meets``.
    """
    frame = trailing(days - 1)
    sent = F.sum(F.col("total_sent").cast("bigint")).over(frame)
    failed = F.sum(F.col("total_failed").cast("bigint")).over(frame)
    out = history.select("campaign_id", "run_date", sent.alias("sent_30d"), failed.alias("failed_30d"))
    total = F.col("sent_30d") + F.col("failed_30d")
    out = out.withColumn(
        "ratio", F.when(total != 0, F.col("sent_30d").cast("double") / total.cast("double"))
    )
    return out.withColumn("meets", F.when(F.col("ratio").isNotNull(), F.col("ratio") >= F.lit(target)))


def error_budget_burn(
    history: DataFrame,
    *,
    short_days: int = 7,
    long_days: int = 30,
    objective: float = 0.99,
    limit: float = 0.25,
) -> DataFrame:
    """Days whose last ``short_days`` failures burn over ``limit`` of the
    ``long_days`` error budget, the budget being ``1 - objective`` of attempts.

    Columns: ``campaign_id, run_date, failed_7d, attempts_30d, burn, freeze``.
    """
    failed = F.sum(F.col("total_failed").cast("bigint")).over(trailing(short_days - 1))
    attempts = F.sum((F.col("total_sent") + F.col("total_failed")).cast("bigint")).over(
        trailing(long_days - 1)
    )
    out = history.select(
        "campaign_id", "run_date", failed.alias("failed_7d"), attempts.alias("attempts_30d")
    )
    budget = F.lit(round(1.0 - objective, 12)) * F.col("attempts_30d").cast("double")
    out = out.withColumn(
        "burn", F.when(F.col("attempts_30d") != 0, F.col("failed_7d").cast("double") / budget)
    )
    return out.withColumn("freeze", F.when(F.col("burn").isNotNull(), F.col("burn") > F.lit(limit)))


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the row count of ``df`` as ``n``."""
    return df.agg(count_where(F.lit(True)).alias("n"))
