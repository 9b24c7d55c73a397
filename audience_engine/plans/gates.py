"""Gate, score-report and run-history jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import gates, scoring, score_stats
from audience_engine.plans.audience import (
    DEFAULT_RUN_DATE,
    DEFAULT_THRESHOLD,
    _audience,
    _scored,
    _tables,
)

DEFAULT_CAMPAIGN = "winback_sms_2025"


def score_freshness(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    min_rows: int = 1) -> DataFrame:
    """Whether the run date's model scores have landed."""
    return gates.score_freshness(_tables(spark, tables_dir).renter_send_scores, run_date, min_rows)


def score_freshness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, renters and latest time of the scores of every UTC date."""
    return score_stats.score_freshness_by_day(_tables(spark, tables_dir).renter_send_scores)


def score_quality_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable or suspicious score rows per UTC date."""
    return score_stats.score_quality_by_day(_tables(spark, tables_dir).renter_send_scores)


def score_versions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and renters per model version and UTC date."""
    return score_stats.score_versions_by_day(_tables(spark, tables_dir).renter_send_scores)


def audience_size_gate(spark: SparkSession, tables_dir: str, campaign_id: str = DEFAULT_CAMPAIGN,
                       run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                       multiplier: float = 2.0, days: int = 14) -> DataFrame:
    """Today's scored audience size against the campaign's 14-day mean."""
    t = _tables(spark, tables_dir)
    return gates.audience_size_gate(_scored(t, run_date, threshold, "sms"), t.campaign_runs,
                                    campaign_id, run_date, multiplier=multiplier, days=days)


def validate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The size gate replayed for every row of the run history."""
    return gates.validate_history(_tables(spark, tables_dir).campaign_runs)


def audience_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience sizes two or three standard deviations from the trailing mean."""
    return gates.audience_anomalies(_tables(spark, tables_dir).campaign_runs)


def completion_slo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 30-day send completion against the 99% objective."""
    return gates.completion_slo(_tables(spark, tables_dir).campaign_runs)


def error_budget_burn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days whose last week burned over a quarter of the 30-day error budget."""
    return gates.error_budget_burn(_tables(spark, tables_dir).campaign_runs)


def _scored_unthresholded(t, run_date) -> DataFrame:
    latest = scoring.latest_scores(t.renter_send_scores, run_date)
    return _audience(t, run_date, "sms").join(
        latest.select("renter_id", scoring.P), "renter_id", "inner"
    )


def threshold_sweep(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    thresholds: list[float] | None = None) -> DataFrame:
    """Scored audience size at each candidate threshold, from one pass."""
    t = _tables(spark, tables_dir)
    return score_stats.threshold_sweep(_scored_unthresholded(t, run_date), thresholds)


def score_distribution(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                       bins: int = 10) -> DataFrame:
    """Histogram of the latest scores over the day's audience."""
    t = _tables(spark, tables_dir)
    return score_stats.score_distribution(_scored_unthresholded(t, run_date), bins)
