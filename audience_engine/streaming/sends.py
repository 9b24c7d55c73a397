"""Incremental delivery of arriving candidates.

Each micro-batch of candidate rows is one campaign run (its ``run_id`` is
derived from the stream's batch id) handled by ``send_campaign``: the ledger
is caught up from the delivery log first and everyone recorded is skipped,
so a batch replayed after a restart resends nobody already logged as sent.
The ledger table is the state; the stream's checkpoint records which files
were handled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.functions.time import date_lit
from audience_engine.plans import runs
from audience_engine.streaming.common import file_stream, run_available


def land_candidates(candidates: DataFrame, path: str, run_date: dt.date) -> DataFrame:
    """Add the candidates who have not landed yet for ``run_date`` to the folder at ``path``;
    return all that have."""
    spark = candidates.sparkSession
    rows = candidates.withColumn("run_date", date_lit(run_date))
    landed = runs.read_history(spark, path)
    if landed is not None:
        seen = landed.where(F.col("run_date") == date_lit(run_date)).select("renter_id").distinct().alias("seen")
        same = F.col("new.renter_id").eqNullSafe(F.col("seen.renter_id"))
        rows = rows.alias("new").join(seen, same, "left_anti")
    rows.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def start_sends(spark: SparkSession, source_path: str, ddl: str, campaign_id: str, run_date: dt.date,
                send_batch: Callable, paths: runs.CampaignPaths, checkpoint: str, *,
                available_now: bool = True, max_files_per_trigger: int | None = None,
                **send_options) -> StreamingQuery:
    candidates = file_stream(spark, source_path, ddl, max_files_per_trigger)

    def send_micro_batch(batch: DataFrame, epoch_id: int) -> None:
        """Candidates left over from earlier run dates are sent as runs of those dates."""
        dated = "run_date" in batch.columns
        for d in sorted(r[0] for r in batch.select("run_date").distinct().collect()) if dated else [run_date]:
            run_id = f"{campaign_id}__{d.isoformat()}__stream-{int(epoch_id):08d}"
            rows = batch.where(F.col("run_date") == date_lit(d)).drop("run_date") if dated else batch
            runs.send_campaign(batch.sparkSession, rows, campaign_id, d, send_batch, paths, run_id=run_id,
                               **send_options)

    writer = candidates.writeStream.foreachBatch(send_micro_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def send_available(spark: SparkSession, source_path: str, ddl: str, campaign_id: str, run_date: dt.date,
                   send_batch: Callable, paths: runs.CampaignPaths, checkpoint: str,
                   max_files_per_trigger: int | None = None, **send_options) -> None:
    run_available([start_sends(spark, source_path, ddl, campaign_id, run_date, send_batch, paths, checkpoint,
                               max_files_per_trigger=max_files_per_trigger, **send_options)])
