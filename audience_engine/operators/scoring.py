"""Model scores: the latest score per person and the scored audience.

``latest_scores`` keeps one row per person with ``row_number() = 1`` over a
window ordered by time and a full tie-break. Spark plans that as a
``WindowGroupLimit`` before the shuffle as well as after it, so each map task
forwards at most one row per person: a person scored many times a day does
not make a hot partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where, score_rank_key, usable_score
from audience_engine.functions.time import as_date, as_instant, date_lit, date_range_if_present, on_day, ts_lit
from audience_engine.operators import audience as aud
from audience_engine.operators.audience import AUDIENCE_COLUMNS

SCORE_COLUMNS = ["renter_id", "predicted_conversion_probability", "model_version", "scored_at"]
SCORED_AUDIENCE_COLUMNS = AUDIENCE_COLUMNS + ["predicted_conversion_probability", "model_version"]

P = "predicted_conversion_probability"


def latest_per_key(candidates: DataFrame, keys: list[str]) -> DataFrame:
    """One score row per ``keys``: latest ``scored_at``, then the higher usable
    probability (NULL and NaN lowest), then ``model_version`` descending with
    NULLs last, then NaN before NULL so that even those ties are fixed."""
    order = Window.partitionBy(*keys).orderBy(
        F.col("scored_at").desc(),
        score_rank_key(P).desc_nulls_last(),
        F.col("model_version").desc_nulls_last(),
        F.isnan(F.col(P)).desc(),
    )
    return (
        candidates.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def latest_scores(
    scores: DataFrame,
    run_date: dt.date | str,
    *,
    model_version: str | None = None,
    cutoff: dt.datetime | str | None = None,
) -> DataFrame:
    """One score per person for ``run_date``: the latest row scored that UTC day.

    ``model_version`` pins a version before the pick (``None`` means any);
    ``cutoff`` keeps only rows scored at or before that instant, so a past run
    can be reproduced. Nothing is thresholded: a NULL or NaN score can be the
    chosen row. Columns: ``renter_id, predicted_conversion_probability,
    model_version, scored_at``.
    """
    d = as_date(run_date)
    cond = (date_range_if_present(scores, "score_date", d, d) & on_day("scored_at", run_date)
            & F.col("renter_id").isNotNull())
    if model_version is not None:
        cond = cond & (F.col("model_version") == F.lit(model_version))
    if cutoff is not None:
        cond = cond & (F.col("scored_at") <= ts_lit(as_instant(cutoff)))
    return latest_per_key(scores.where(cond).select(*SCORE_COLUMNS), ["renter_id"])


def scored_rows(audience: DataFrame, latest: DataFrame, threshold: float = 0.30) -> DataFrame:
    """Audience rows whose latest score is usable and at least ``threshold``."""
    if threshold is None:
        raise ValueError("threshold is required")
    return (
        audience.join(latest.select("renter_id", P, "model_version"), "renter_id", "inner")
        .where(usable_score(P) & (F.col(P) >= F.lit(float(threshold))))
        .select(*SCORED_AUDIENCE_COLUMNS)
    )


def order_scored(df: DataFrame) -> DataFrame:
    """Send order: probability descending, then id, then fixed tie-breaks."""
    return df.orderBy(
        F.col(P).desc(),
        F.col("renter_id").asc(),
        F.col("last_login").asc_nulls_first(),
        F.col("email").asc_nulls_first(),
        F.col("phone").asc_nulls_first(),
    )


def scored_audience(audience: DataFrame, latest: DataFrame, threshold: float = 0.30) -> DataFrame:
    """The audience restricted by the latest score, in send order.

    The threshold applies after the latest row is picked, so a later low or
    NULL score hides an earlier high one. Duplicate audience rows each stay.
    """
    return order_scored(scored_rows(audience, latest, threshold))


def score_coverage(
    audience: DataFrame, latest: DataFrame, run_date: dt.date | str, threshold: float = 0.30
) -> DataFrame:
    """One row counting how much of the audience has a usable score and passes."""
    marked = audience.select("renter_id").join(
        latest.select("renter_id", P, F.lit(True).alias("_scored")), "renter_id", "left"
    )
    usable = usable_score(P)
    counts = marked.agg(
        F.count(F.lit(1)).alias("audience_rows"),
        count_where(usable).alias("scored_rows"),
        count_where(F.col("_scored").isNull()).alias("unscored_rows"),
        count_where(usable & (F.col(P) < F.lit(float(threshold)))).alias("below_threshold"),
    )
    return counts.select(
        date_lit(run_date).alias("run_date"),
        "audience_rows",
        "scored_rows",
        "unscored_rows",
        "below_threshold",
        (F.col("scored_rows") - F.col("below_threshold")).alias("selected"),
    )


FUNNEL_STEPS = ["searchers", "eligible_profiles", "joined", "unsuppressed", "scored", "selected"]


def audience_funnel(
    profiles: DataFrame,
    activity: DataFrame,
    suppression: DataFrame,
    scores: DataFrame,
    run_date: dt.date | str,
    threshold: float = 0.30,
    *,
    channel: str = "sms",
) -> DataFrame:
    """Row counts after each step that narrows the audience, one row per step.

    Columns: ``step_no, step, rows``. From step 3 on the counts never grow.
    """
    counts = aud.search_counts(activity, run_date)
    eligible = aud.eligible_profiles(profiles, run_date, channel=channel)
    joined = eligible.join(counts, "renter_id", "inner")
    rows = aud.audience_rows(profiles, activity, suppression, run_date, channel=channel)
    latest = latest_scores(scores, run_date)
    scored = rows.join(latest.select("renter_id", P), "renter_id", "inner").where(usable_score(P))
    selected = scored.where(F.col(P) >= F.lit(float(threshold)))
    steps = [counts, eligible, joined, rows, scored, selected]
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(i + 1).cast("int").alias("step_no"), F.lit(name).alias("step"), "rows"
        )
        for i, (name, df) in enumerate(zip(FUNNEL_STEPS, steps))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
