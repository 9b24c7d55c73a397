"""Monitoring metrics of all campaigns in one table, tagged by campaign and segment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.time import utc_date
from audience_engine.operators.delivery_metrics import distinct_batches


def metric_feed(segments: DataFrame, campaign_runs: DataFrame, dag_runs: DataFrame,
                send_batches: DataFrame) -> DataFrame:
    """Audience size, completion ratio, run duration and provider requests.

    Each measurement is given once for every registered segment of its campaign, valid or
    not, and once without a segment if the campaign has none. Only ``provider_requests``
    has a status code; batches whose call raised form a group without one.
    """

    def measured(rows: DataFrame, name: str, date: str, value: Column, status: Column | None = None) -> DataFrame:
        return rows.select(
            F.lit(name).alias("metric"), "campaign_id", F.col(date).alias("metric_date"),
            (F.lit(None) if status is None else status).cast("int").alias("status_code"),
            value.cast("double").alias("value"),
        )

    handled = F.col("total_sent") + F.col("total_failed")
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000)
    requests = (
        distinct_batches(send_batches)
        .groupBy("campaign_id", utc_date("sent_at").alias("metric_date"), "status_code")
        .agg(F.count("batch_id").alias("n"))
    )
    feed = reduce(DataFrame.unionByName, [
        measured(campaign_runs, "audience_size", "run_date", F.col("audience_size")),
        measured(campaign_runs.where(handled != 0), "send_completion_ratio", "run_date",
                 F.col("total_sent") / handled),
        measured(dag_runs.where(F.col("ended_at").isNotNull()), "run_duration_seconds", "run_date", seconds),
        measured(requests, "provider_requests", "metric_date", F.col("n"), F.col("status_code")),
    ])
    tags = segments.select("campaign_id", F.col("id").alias("segment_id"))
    return feed.join(tags, "campaign_id", "left").select(
        "metric", "campaign_id", "segment_id", "metric_date", "status_code", "value"
    )
