"""Landing, quality and distribution reports over model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where, usable_score
from audience_engine.functions.time import utc_date

P = "predicted_conversion_probability"


def score_freshness_by_day(scores: DataFrame) -> DataFrame:
    """One row per UTC score date: ``score_date, n_rows, n_renters, latest_scored_at``."""
    return (
        scores.groupBy(utc_date("scored_at").alias("score_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("renter_id").alias("n_renters"),
            F.max("scored_at").alias("latest_scored_at"),
        )
    )


def score_versions_by_day(scores: DataFrame) -> DataFrame:
    """Rows and renters per score date and model version (NULL its own group)."""
    return (
        scores.groupBy(utc_date("scored_at").alias("score_date"), "model_version")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("renter_id").alias("n_renters"),
            F.min("scored_at").alias("first_scored_at"),
            F.max("scored_at").alias("last_scored_at"),
        )
    )


def score_quality_by_day(scores: DataFrame) -> DataFrame:
    """Per score date: rows that are NULL, NaN, out of [0, 1], versionless,
    exact repeats, and (renter, instant) pairs scored with differing rows.

    Two aggregation levels, both combining map-side: whole rows first, then
    ``(renter_id, scored_at)``. Many differing rows at one instant are spread
    by the first level before the second counts them.
    """
    p = F.col(P)
    whole = scores.groupBy("renter_id", "scored_at", P, "model_version").agg(
        F.count(F.lit(1)).alias("mult")
    )
    flags = {
        "n_null_score": p.isNull(),
        "n_nan_score": F.isnan(p),
        "n_out_of_range": usable_score(p) & ((p < 0) | (p > 1)),
        "n_null_version": F.col("model_version").isNull(),
    }
    per_instant = whole.groupBy("renter_id", "scored_at").agg(
        F.sum("mult").alias("n"),
        F.count(F.lit(1)).alias("variants"),
        *[F.sum(F.when(cond, F.col("mult")).otherwise(0)).alias(name) for name, cond in flags.items()],
    )
    per_day = per_instant.groupBy(utc_date("scored_at").alias("score_date")).agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        *[F.sum(name).cast("bigint").alias(name) for name in flags],
        F.sum("variants").cast("bigint").alias("_distinct_rows"),
        count_where(F.col("variants") >= 2).alias("n_same_instant"),
    )
    return per_day.select(
        "score_date",
        "n_rows",
        *flags,
        (F.col("n_rows") - F.col("_distinct_rows")).alias("n_exact_repeats"),
        "n_same_instant",
    )


def default_thresholds(step: int = 20) -> list[float]:
    """0, 1/step, ..., 1 as doubles (21 values for the default step)."""
    return [i / step for i in range(step + 1)]


def threshold_sweep(scored: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    """Rows at or above each threshold, from one aggregation over ``scored``.

    ``scored`` holds audience rows with their latest probability; NULL and NaN
    never count. Columns: ``threshold, audience_size``.
    """
    ts = default_thresholds() if thresholds is None else [float(t) for t in thresholds]
    usable = usable_score(P)
    agg = scored.agg(*[count_where(usable & (F.col(P) >= F.lit(t))).alias(f"_t{i}") for i, t in enumerate(ts)])
    pairs = F.array(*[
        F.struct(F.lit(t).cast("double").alias("threshold"), F.col(f"_t{i}").alias("audience_size"))
        for i, t in enumerate(ts)
    ])
    return agg.select(F.inline(pairs))


def score_distribution(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Histogram of usable probabilities in ``bins`` equal bins over [0, 1].

    Bin ``b`` covers ``[(b-1)/bins, b/bins)``; the last bin also holds 1.0.
    Every bin appears. Columns: ``bin, lower, upper, n``.
    """
    p = F.col(P)
    usable = usable_score(P)
    bounds = [((b - 1) / bins, b / bins) for b in range(1, bins + 1)]
    conds = [
        usable & (p >= F.lit(lo)) & ((p < F.lit(hi)) if b < bins else (p <= F.lit(hi)))
        for b, (lo, hi) in enumerate(bounds, start=1)
    ]
    agg = scored.agg(*[count_where(c).alias(f"_b{b}") for b, c in enumerate(conds, start=1)])
    rows = F.array(*[
        F.struct(
            F.lit(b).cast("int").alias("bin"),
            F.lit(lo).cast("double").alias("lower"),
            F.lit(hi).cast("double").alias("upper"),
            F.col(f"_b{b}").alias("n"),
        )
        for b, (lo, hi) in enumerate(bounds, start=1)
    ])
    return agg.select(F.inline(rows))
