"""The daily run for every segment of the registry.

All audiences are built in one job and stored as the day's snapshots. Each segment then has a plan,
batches and a status of its own, so an error ends that segment's run and no other. Segments of one
campaign run one after the other, since they share its ledger; different campaigns run side by side.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import as_date, date_lit
from audience_engine.operators import delivery
from audience_engine.operators.planning import check_batch_size
from audience_engine.operators.scoring import P
from audience_engine.operators.segments import SEGMENT_AUDIENCE_COLUMNS, segment_run_summary
from audience_engine.plans import runs
from audience_engine.plans.audience import DEFAULT_RUN_DATE, _tables
from audience_engine.plans.campaign import _history, seeded_paths
from audience_engine.plans.segments import _audiences
from audience_engine.sources import versions

CAMPAIGNS_AT_ONCE = 4
STATUS_DDL = ("run_date DATE, segment_id STRING, campaign_id STRING, action STRING, audience_size BIGINT, "
              "verdict STRING, total_sent BIGINT, total_failed BIGINT, total_skipped BIGINT, status STRING, "
              "elapsed_seconds DOUBLE")
RESULT = ["segment_id", "campaign_id", "action", "audience_size", "verdict", "total_sent", "total_failed",
          "total_skipped"]
UNSENT = {"skip": "skipped (model unavailable)", "fail": "failed (model unavailable)", "wait": "waiting for the model"}


def _order() -> list:
    best = F.col(P).desc_nulls_last()
    return [best, *runs.unscored_order()]


def daily_segment_run(
    spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, started_at=None, as_of=None,
    send_batch: Callable = delivery.dry_run_sender, state_dir: str | None = None, batch_size: int = 100,
    **send_options,
) -> DataFrame:
    """Decide, build, check, send and report every valid segment.

    Returns what each segment did. The statuses, with the error of a segment that failed, are
    appended to ``segment_runs`` in the state folder, and each campaign's first run of a date to
    its run history.
    """
    check_batch_size(batch_size)
    t, d = _tables(spark, tables_dir), as_date(run_date)
    paths = seeded_paths(spark, t, "daily_segment_run", send_batch, state_dir)
    resolved, audiences = _audiences(t, run_date, started_at, as_of)
    stored = versions.publish(audiences, f"{paths.snapshots}/segments/{d:%Y%m%d}", partition_by=("segment_id",))
    kinds = audiences.select(*SEGMENT_AUDIENCE_COLUMNS).schema
    snapshot = spark.read.schema(kinds).parquet(stored)
    history = _history(spark, t, paths)
    segments = sorted(segment_run_summary(resolved, snapshot, history, d).collect(),
                      key=lambda s: (s["campaign_id"], s["segment_id"]))

    def run(segment) -> tuple:
        status, counts = UNSENT.get(segment["action"], f"stopped ({segment['verdict']})"), (0, 0, 0, None)
        if segment["verdict"] == "ok":
            rows = snapshot.where(F.col("segment_id") == F.lit(segment["segment_id"])).drop("segment_id", "campaign_id")
            try:
                sent = runs.send_campaign(spark, rows, segment["campaign_id"], d, send_batch, paths, order=_order(),
                                          batch_size=batch_size, **send_options).first()
            except Exception as exc:  # the other segments still run
                status = f"error: {type(exc).__name__}: {exc}"[:1000]
            else:
                status = "sent" if sent["state"] == "finished" else "halted"
                counts = tuple(sent[c] for c in ("total_sent", "total_failed", "total_skipped", "elapsed_seconds"))
        fields = (segment[c] for c in ("segment_id", "campaign_id", "action", "audience_size", "verdict"))
        return (d, *fields, *counts[:3], status, counts[3])

    campaigns = [list(group) for _, group in itertools.groupby(segments, key=lambda s: s["campaign_id"])]
    with ThreadPoolExecutor(CAMPAIGNS_AT_ONCE) as pool:
        done = [row for rows in pool.map(lambda group: [run(s) for s in group], campaigns) for row in rows]
    report = spark.createDataFrame(done, STATUS_DDL)
    report.coalesce(1).write.mode("append").parquet(f"{paths.root}/segment_runs")
    of_campaign = report.where("status IN ('sent', 'halted')").groupBy("campaign_id").agg(
        *[F.sum(c).alias(c) for c in ("audience_size", "total_sent", "total_failed", "total_skipped", "elapsed_seconds")]
    ).withColumn("run_date", date_lit(d))
    runs.record_run(spark, paths.history, history, of_campaign)
    return report.select(*RESULT)
