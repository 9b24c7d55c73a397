"""The run report: per-run outcome counts and the idempotent run history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where

HISTORY_COLUMNS = [
    "campaign_id", "run_date", "audience_size", "total_sent", "total_failed", "total_skipped",
    "elapsed_seconds",
]
RUN_KEY = ["campaign_id", "run_date"]


def run_outcome_counts(delivery_log: DataFrame) -> DataFrame:
    """Sent, failed and skipped recipients per campaign and run date.

    Exact repeated log rows count once; distinct rows of one renter each count.
    ``audience_size`` is the sum of the three.
    """
    agg = (
        delivery_log.distinct()
        .groupBy(*RUN_KEY)
        .agg(
            count_where(F.col("outcome") == "sent").alias("total_sent"),
            count_where(F.col("outcome") == "failed").alias("total_failed"),
            count_where(F.col("outcome") == "skipped").alias("total_skipped"),
        )
    )
    size = F.col("total_sent") + F.col("total_failed") + F.col("total_skipped")
    return agg.select(*RUN_KEY, size.alias("audience_size"), "total_sent", "total_failed",
                      "total_skipped")


def report_key() -> F.Column:
    """``campaign_id:YYYY-MM-DD``, the idempotency key of a report."""
    return F.concat_ws(":", F.col("campaign_id"), F.date_format("run_date", "yyyy-MM-dd"))


def new_reports(history: DataFrame, summaries: DataFrame) -> DataFrame:
    """Summaries whose ``(campaign_id, run_date)`` is not in ``history`` yet,
    one per key, in the history's columns."""
    if "elapsed_seconds" not in summaries.columns:
        summaries = summaries.withColumn("elapsed_seconds", F.lit(None).cast("double"))
    fresh = summaries.select(*HISTORY_COLUMNS).dropDuplicates(RUN_KEY)
    return fresh.join(history.select(*RUN_KEY), RUN_KEY, "left_anti")


def with_report_key(history: DataFrame) -> DataFrame:
    return history.select(*HISTORY_COLUMNS, report_key().alias("report_key"))
