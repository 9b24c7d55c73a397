"""Audience and score jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from audience_engine.functions.time import as_date, midnight
from audience_engine.operators import audience as aud
from audience_engine.operators.backfill import audience_size_backfill as backfill
from audience_engine.operators import scoring
from audience_engine.session import ensure_session
from audience_engine.sources.tables import Tables

DEFAULT_RUN_DATE = dt.date(2025, 6, 30)
DEFAULT_THRESHOLD = 0.30


def _tables(spark: SparkSession, tables_dir: str) -> Tables:
    ensure_session(spark)
    return Tables(spark, tables_dir)


def search_counts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                  lookback_days: int = 90, min_events: int = 3) -> DataFrame:
    """Each renter's searches in the 90 days before the run date, kept at three or more."""
    t = _tables(spark, tables_dir)
    return aud.search_counts(t.renter_activity, run_date, lookback_days=lookback_days,
                             min_events=min_events)


def eligible_profiles(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                      dormant_days: int = 30) -> DataFrame:
    """Profile rows that may receive an SMS on the run date."""
    t = _tables(spark, tables_dir)
    return aud.eligible_profiles(t.renter_profiles, run_date, dormant_days=dormant_days)


def _audience(t: Tables, run_date, channel: str) -> DataFrame:
    return aud.audience_rows(t.renter_profiles, t.renter_activity, t.suppression_list, run_date,
                             channel=channel)


def sms_audience(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The unscored daily SMS audience, ordered by renter id."""
    return aud.order_audience(_audience(_tables(spark, tables_dir), run_date, "sms"))


def email_audience(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The unscored daily email audience, ordered by renter id."""
    return aud.order_audience(_audience(_tables(spark, tables_dir), run_date, "email"))


def latest_scores(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One score per renter: the latest row scored on the run date."""
    t = _tables(spark, tables_dir)
    return scoring.latest_scores(t.renter_send_scores, run_date)


def latest_scores_pinned(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                         model_version: str | None = "v3") -> DataFrame:
    """The latest same-day score per renter among rows of one model version."""
    t = _tables(spark, tables_dir)
    return scoring.latest_scores(t.renter_send_scores, run_date, model_version=model_version)


def latest_scores_as_of(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                        cutoff: dt.datetime | str | None = None) -> DataFrame:
    """The latest same-day score per renter as known at a cutoff (default 06:00 UTC)."""
    t = _tables(spark, tables_dir)
    if cutoff is None:
        cutoff = midnight(run_date) + dt.timedelta(hours=6)
    return scoring.latest_scores(t.renter_send_scores, run_date, cutoff=cutoff)


def _scored(t: Tables, run_date, threshold: float, channel: str) -> DataFrame:
    latest = scoring.latest_scores(t.renter_send_scores, run_date)
    return scoring.scored_rows(_audience(t, run_date, channel), latest, threshold)


def scored_audience(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The SMS audience whose latest same-day score meets the threshold, in send order."""
    return scoring.order_scored(_scored(_tables(spark, tables_dir), run_date, threshold, "sms"))


def email_scored_audience(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                          threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The email audience whose latest same-day score meets the threshold, in send order."""
    return scoring.order_scored(_scored(_tables(spark, tables_dir), run_date, threshold, "email"))


def score_coverage(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                   threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """How much of the day's SMS audience has a usable score and passes the threshold."""
    t = _tables(spark, tables_dir)
    latest = scoring.latest_scores(t.renter_send_scores, run_date)
    return scoring.score_coverage(_audience(t, run_date, "sms"), latest, run_date, threshold)


def audience_funnel(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Counts after each step that narrows the day's SMS audience."""
    t = _tables(spark, tables_dir)
    return scoring.audience_funnel(t.renter_profiles, t.renter_activity, t.suppression_list,
                                   t.renter_send_scores, as_date(run_date), threshold)


def audience_size_backfill(spark: SparkSession, tables_dir: str, first=dt.date(2025, 4, 1),
                           last=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Unscored and scored SMS audience sizes for every run date in a range."""
    t = _tables(spark, tables_dir)
    return backfill(t.renter_profiles, t.renter_activity, t.suppression_list, t.renter_send_scores,
                    first, last, threshold)
