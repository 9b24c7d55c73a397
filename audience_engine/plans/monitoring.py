"""Delivery and scheduler monitoring jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.operators import delivery_metrics as dm
from audience_engine.operators import calibration, gates, lift, message_trail, reports, run_metrics
from audience_engine.operators import metric_feed as feed
from audience_engine.plans.audience import _tables


def request_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider requests, recipients and calls per campaign and final status."""
    return dm.request_metrics(_tables(spark, tables_dir).send_batches)


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches per campaign in fixed provider-latency buckets."""
    return dm.latency_histogram(_tables(spark, tables_dir).send_batches)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95, p99 provider latency per campaign."""
    return dm.latency_percentiles(_tables(spark, tables_dir).send_batches)


def error_rate_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider 5xx share per campaign in ten-minute windows, with the 5% alert."""
    return dm.error_rate_windows(_tables(spark, tables_dir).send_batches)


def delivery_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients sent and failed per campaign and send day."""
    return dm.delivery_daily_totals(_tables(spark, tables_dir).send_batches)


def rate_limit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate-limit retries and exhausted batches per campaign and send day."""
    return dm.rate_limit_summary(_tables(spark, tables_dir).send_batches)


def outage_streaks(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Runs of five or more consecutive failed provider calls within a run."""
    return dm.outage_streaks(_tables(spark, tables_dir).send_batches, n)


def batch_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recipient log per batch, checked against the batch log."""
    t = _tables(spark, tables_dir)
    return dm.batch_rollup(t.delivery_log, t.send_batches)


def duplicate_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters sent one campaign more than once on a run date."""
    return dm.duplicate_sends(_tables(spark, tables_dir).delivery_log)


def reconcile_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our sends against the provider export per campaign and renter."""
    t = _tables(spark, tables_dir)
    return dm.reconcile_deliveries(t.delivery_log, t.provider_export)


def campaign_outcomes(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Renters reached and renters who unsubscribed within a week, per campaign run."""
    t = _tables(spark, tables_dir)
    return dm.campaign_outcomes(t.delivery_log, t.suppression_list, days)


def failure_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed recipients per campaign by provider error."""
    return dm.failure_breakdown(_tables(spark, tables_dir).delivery_log)


def retry_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters whose delivery failed and who were never sent since."""
    return dm.retry_backlog(_tables(spark, tables_dir).delivery_log)


def provider_delivery_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered share of provider-reported messages per campaign and day."""
    return dm.provider_delivery_rates(_tables(spark, tables_dir).provider_export)


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p95 run duration and SLA misses per campaign."""
    return run_metrics.run_durations(_tables(spark, tables_dir).dag_runs)


def sla_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that ended after 08:00 UTC of their run date, or never ended."""
    return run_metrics.sla_misses(_tables(spark, tables_dir).dag_runs)


def overlapping_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of runs of one campaign that were active at the same time."""
    return run_metrics.overlapping_runs(_tables(spark, tables_dir).dag_runs)


def run_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent, failed and skipped recipients per campaign run, from the delivery log."""
    return reports.run_outcome_counts(_tables(spark, tables_dir).delivery_log)


def campaign_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard line per campaign run: size verdict, anomaly level,
    completion ratio, duplicate-send keys and error-rate alert windows."""
    t = _tables(spark, tables_dir)
    history = t.campaign_runs
    key = ["campaign_id", "run_date"]
    verdicts = gates.validate_history(history).select(*key, "audience_size", "verdict")
    levels = gates.audience_anomalies(history).select(*key, "level")
    completion = gates.completion_slo(history).select(*key, F.col("ratio").alias("completion_ratio"))
    dups = dm.duplicate_sends(t.delivery_log).groupBy(*key).agg(
        F.count(F.lit(1)).alias("duplicate_keys")
    )
    alerts = (
        dm.error_rate_windows(t.send_batches)
        .where(F.col("alert"))
        .groupBy("campaign_id", utc_date("window_start").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("alert_windows"))
    )
    return (
        verdicts.join(levels, key, "left")
        .join(completion, key, "left")
        .join(dups, key, "left")
        .join(alerts, key, "left")
        .select(
            *key, "audience_size", "verdict", "level", "completion_ratio",
            F.coalesce("duplicate_keys", F.lit(0)).cast("bigint").alias("duplicate_keys"),
            F.coalesce("alert_windows", F.lit(0)).cast("bigint").alias("alert_windows"),
        )
    )


def reconcile_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message by the provider's id, with its reported fate."""
    t = _tables(spark, tables_dir)
    return message_trail.reconcile_messages(t.message_log, t.provider_export)


def delivery_log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose recipient or message rows were lost, and such rows without a batch."""
    t = _tables(spark, tables_dir)
    return message_trail.delivery_log_gaps(t.send_batches, t.delivery_log, t.message_log)


def sends_after_suppression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renters who were sent a campaign after they had been suppressed."""
    t = _tables(spark, tables_dir)
    return message_trail.sends_after_suppression(t.delivery_log, t.suppression_list)


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed conversion per campaign, model version and score band."""
    t = _tables(spark, tables_dir)
    return calibration.score_calibration(t.delivery_log, t.renter_send_scores, t.renter_activity)


def campaign_lift(spark: SparkSession, tables_dir: str, last_run_date="2025-05-31") -> DataFrame:
    """Conversions of contacted renters against those of equally active renters left alone."""
    t = _tables(spark, tables_dir)
    return lift.campaign_lift(t.delivery_log, t.renter_activity, last_run_date)


def metric_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All monitoring metrics in one table, tagged by campaign and segment."""
    t = _tables(spark, tables_dir)
    return feed.metric_feed(t.segments, t.campaign_runs, t.dag_runs, t.send_batches)
