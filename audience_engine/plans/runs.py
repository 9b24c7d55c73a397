"""Campaign runs: plan, deliver, keep the ledger, summarise, report.

These functions take DataFrames and storage paths; the jobs in
``plans.campaign`` wire them to a folder of tables. Control flow (gates,
recovery) runs on the Spark driver and only one-row verdicts and counts are
collected; the recipients themselves never leave the executors.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import time
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.columns import count_where
from audience_engine.functions.time import as_date, date_lit
from audience_engine.operators import delivery, gates, ledger, planning, reports, snapshots
from audience_engine.operators.claims import Claim, claimed
from audience_engine.operators.scoring import P

def scored_order() -> list[Column]:
    """Send order of a scored audience: best score first, then a fixed tie-break."""
    return [F.col(P).desc(), F.col("renter_id").asc(), F.col("last_login").asc_nulls_first(),
            F.col("email").asc_nulls_first(), F.col("phone").asc_nulls_first()]


def unscored_order() -> list[Column]:
    """Send order of an unscored audience."""
    return [F.col("renter_id").asc(), F.col("last_login").asc_nulls_first(),
            F.col("email").asc_nulls_first(), F.col("phone").asc_nulls_first()]


@dataclasses.dataclass
class CampaignPaths:
    """Where one campaign keeps its tables."""

    root: str

    @property
    def ledger(self) -> str:
        return f"{self.root}/sent_ledger"

    @property
    def log(self) -> str:
        return f"{self.root}/delivery_log"

    @property
    def batches(self) -> str:
        """The batch log, with the columns of ``send_batches``, in a folder for each attempt of a run."""
        return f"{self.root}/send_batches"

    def records(self, campaign_id: str) -> str:
        """What sending tasks recorded, in a folder for each attempt of a run."""
        return f"{self.root}/batch_records/{quote(campaign_id, safe='')}"

    def landing(self, campaign_id: str) -> str:
        """Where the campaign's candidates land for the sending stream."""
        return f"{self.root}/candidates/{quote(campaign_id, safe='')}"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def history(self) -> str:
        return f"{self.root}/campaign_runs"

    def claims(self, campaign_id: str) -> str:
        """Which run of the campaign may send."""
        return f"{self.root}/claims/{quote(campaign_id, safe='')}"

    def plan(self, run_id: str) -> str:
        return f"{self.root}/plans/{run_id}"

    def run_log(self, run_id: str) -> str:
        """Log rows of every attempt of one run."""
        return f"{self.log}/{run_id}"


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the stored rows."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def settle(spark: SparkSession, paths: CampaignPaths, campaign_id: str, attempt: str) -> None:
    """Bring one attempt's recorded batches into the logs and the ledger.

    The ledger comes first, since it decides who is contacted. If this is cut off, the
    next run repeats it: the ledger then stays as it is, and log rows may occur twice.
    """
    folder = f"{paths.records(campaign_id)}/{attempt}"
    records = delivery.read_records(spark, folder)
    log = delivery.recipient_rows(records)
    ledger.record_sent(spark, paths.ledger, ledger.sent_pairs(log), campaign_id)
    run_id = attempt.rsplit("--", 1)[0]
    log.write.mode("append").parquet(f"{paths.run_log(run_id)}/{attempt}")
    delivery.batch_rows(records).write.mode("append").parquet(f"{paths.batches}/attempt={quote(attempt, safe='')}")
    delivery.mark_finished(spark, folder)


def settle_unfinished(spark: SparkSession, paths: CampaignPaths, campaign_id: str) -> None:
    """Settle the attempts that a crash cut off. Finished ones are not read again."""
    for attempt in delivery.unfinished(spark, paths.records(campaign_id)):
        settle(spark, paths, campaign_id, attempt)


def summarize_run(log: DataFrame, run_id: str, elapsed_seconds: float | None = None) -> DataFrame:
    """One row: sent, failed and skipped recipients of ``run_id`` and their sum."""
    agg = log.where(F.col("run_id") == F.lit(run_id)).agg(
        count_where(F.col("outcome") == "sent").alias("total_sent"),
        count_where(F.col("outcome") == "failed").alias("total_failed"),
        count_where(F.col("outcome") == "skipped").alias("total_skipped"),
    )
    return agg.select(
        (F.col("total_sent") + F.col("total_failed") + F.col("total_skipped")).alias("audience_size"),
        "total_sent", "total_failed", "total_skipped",
        F.lit(None if elapsed_seconds is None else round(elapsed_seconds, 3)).cast("double")
        .alias("elapsed_seconds"),
    )


def send_campaign(
    spark: SparkSession,
    recipients: DataFrame,
    campaign_id: str,
    run_date: dt.date | str,
    send_batch: Callable,
    paths: CampaignPaths,
    *,
    order: list[Column] | None = None,
    batch_size: int = 100,
    concurrency: int = 4,
    calls_per_second: float = 50.0,
    policy: delivery.RetryPolicy = delivery.RetryPolicy(),
    run_id: str | None = None,
    sleep: Callable[[float], None] | None = None,
    dedupe: bool = True,
    halt_after: int = delivery.HALT_AFTER,
    probe: bool = False,
    claim: Claim | None = None,
) -> DataFrame:
    """Deliver ``recipients`` for one campaign run and return its summary row.

    Steps: settle what a crashed run recorded; plan and save the plan; log the
    skipped rows; send the pending batches, each recorded before the next; settle
    them. A crash repeats at most the calls that were open, one for each of the
    ``concurrency`` sending tasks. A rerun skips everyone recorded.

    The run holds the campaign's claim, so a second one started meanwhile raises
    ``CampaignBusy``; pass ``claim`` if the caller holds it. After ``halt_after`` failed
    batches in a row the run is ``halted``, and the rest stays pending for the next one.
    With ``probe``, one recipient is sent first, and the run halts if that fails. Columns:
    ``campaign_id, run_date, run_id, audience_size, total_sent, total_failed,
    total_skipped, elapsed_seconds, state, still_pending``.
    """
    if claim is None:
        with claimed(spark, paths.claims(campaign_id)) as own:
            return send_campaign(
                spark, recipients, campaign_id, run_date, send_batch, paths, order=order, batch_size=batch_size,
                concurrency=concurrency, calls_per_second=calls_per_second, policy=policy, run_id=run_id,
                sleep=sleep, dedupe=dedupe, halt_after=halt_after, probe=probe, claim=own,
            )
    planning.check_batch_size(batch_size)
    started = time.perf_counter()
    d = as_date(run_date)
    run_id = run_id or f"{campaign_id}__{d.isoformat()}__{uuid.uuid4().hex[:12]}"
    if "/" in run_id:
        raise ValueError(f"run_id may not contain '/': {run_id!r}")
    settle_unfinished(spark, paths, campaign_id)
    sent_ids = ledger.read_ledger(spark, paths.ledger, campaign_id).select("renter_id")
    attempt = f"{run_id}--{uuid.uuid4().hex[:12]}"
    plan = planning.plan_sends(recipients, sent_ids, order or scored_order(), batch_size=batch_size,
                               dedupe=dedupe, probe=probe)
    plan_path = paths.plan(f"{run_id}/{uuid.uuid4().hex}")
    plan = save(plan, plan_path)
    attempt_log = f"{paths.run_log(run_id)}/{attempt}"
    delivery.skipped_rows(plan, campaign_id, run_id, d).write.mode("errorifexists").parquet(attempt_log)
    payloads = planning.batch_payloads(plan, campaign_id)
    options = dict(campaign_id=campaign_id, run_id=run_id, run_date=d, policy=policy, sleep=sleep,
                   calls_per_second=calls_per_second, claim=claim)
    records = f"{paths.records(campaign_id)}/{attempt}"
    finished = True
    if probe:
        finished = delivery.send_batches(payloads.where("batch_id = 0"), send_batch, records, concurrency=1,
                                         halt_after=1, **options)
    if finished:
        finished = delivery.send_batches(payloads, send_batch, records, concurrency=concurrency,
                                         halt_after=halt_after, **options)
    settle(spark, paths, campaign_id, attempt)
    summary = summarize_run(delivery.read_log(spark, attempt_log), run_id, time.perf_counter() - started)
    pending = plan.where(F.col("disposition") == "pending").count()
    return summary.select(
        F.lit(campaign_id).alias("campaign_id"), date_lit(d).alias("run_date"), F.lit(run_id).alias("run_id"),
        *summary.columns, F.lit("finished" if finished else "halted").alias("state"),
        (F.lit(pending) - F.col("total_sent")).alias("still_pending"),
    )


def guarded_run(
    spark: SparkSession,
    recipients: DataFrame,
    campaign_id: str,
    run_date: dt.date | str,
    sender_for: Callable[[int], Callable],
    paths: CampaignPaths,
    *,
    tries: int = 3,
    wait_seconds: float = 600.0,
    **send_options,
) -> DataFrame:
    """Send a campaign, and try again after the provider was down.

    ``sender_for`` gives the client of each try, numbered from 1. Only a halted try is
    followed by another, ``wait_seconds`` later, which probes with one recipient first. The
    campaign is claimed until the last try ends. One row per try: ``try_number, state,
    total_sent, total_failed, still_pending``.
    """
    rows = []
    with claimed(spark, paths.claims(campaign_id)) as claim:
        for number in range(1, tries + 1):
            if number > 1:
                time.sleep(wait_seconds)
            row = send_campaign(spark, recipients, campaign_id, run_date, sender_for(number), paths,
                                probe=number > 1, claim=claim, **send_options).first()
            rows.append((number, *(row[c] for c in ("state", "total_sent", "total_failed", "still_pending"))))
            if row["state"] == "finished" or not claim.held():
                break
    return spark.createDataFrame(rows, "try_number INT, state STRING, total_sent BIGINT, total_failed BIGINT, "
                                       "still_pending BIGINT")


class GateStopped(RuntimeError):
    """A gate stopped the run before sending."""


def daily_run(
    spark: SparkSession,
    *,
    campaign_id: str,
    run_date: dt.date | str,
    scores: DataFrame,
    build_audience: Callable[[], DataFrame],
    history: DataFrame,
    send_batch: Callable,
    paths: CampaignPaths,
    min_rows: int = 1,
    multiplier: float = 2.0,
    days: int = 14,
    on_stop: str = "raise",
    **send_options,
) -> DataFrame:
    """The daily run: freshness gate, snapshot, size gate, send, report.

    ``build_audience`` returns the scored audience (unordered). A stopped gate
    raises ``GateStopped`` unless ``on_stop="report"``, which returns the
    status row instead. The report row is added to the history table at
    ``paths.history`` only if its ``(campaign_id, run_date)`` is new. Returns
    one row: ``campaign_id, run_date, status, latest_scored_at, audience_size,
    baseline, verdict, total_sent, total_failed, total_skipped,
    elapsed_seconds``.
    """
    if on_stop not in ("raise", "report"):
        raise ValueError("on_stop must be 'raise' or 'report'")
    d = as_date(run_date)
    started = time.perf_counter()
    fresh = gates.score_freshness(scores, d, min_rows).first()
    status, size_row, summary = "sent", None, None
    if not fresh["is_fresh"]:
        status = "stopped_stale_scores"
    else:
        path = snapshots.write_snapshot(build_audience(), paths.snapshots, campaign_id, d)
        snapshot = spark.read.parquet(path).drop("campaign_id", "run_date")
        size_row = gates.audience_size_gate(snapshot, history, campaign_id, d, multiplier=multiplier,
                                            days=days).first()
        if size_row["verdict"] != "ok":
            status = f"stopped_{size_row['verdict']}"
        else:
            summary = send_campaign(spark, snapshot, campaign_id, d, send_batch, paths,
                                    **send_options).first()
    if status != "sent" and on_stop == "raise":
        raise GateStopped(f"{campaign_id} {d}: {status}")
    elapsed = round(time.perf_counter() - started, 3)
    if summary is not None:
        report = spark.createDataFrame(
            [(campaign_id, d, summary["audience_size"], summary["total_sent"], summary["total_failed"],
              summary["total_skipped"], elapsed)],
            ", ".join(f"{c} {t}" for c, t in zip(reports.HISTORY_COLUMNS, [
                "STRING", "DATE", "BIGINT", "BIGINT", "BIGINT", "BIGINT", "DOUBLE"])),
        )
        record_run(spark, paths.history, history, report)
    row = {
        "campaign_id": campaign_id, "run_date": d, "status": status,
        "latest_scored_at": fresh["latest_scored_at"],
        "audience_size": None if size_row is None else size_row["audience_size"],
        "baseline": None if size_row is None else size_row["baseline"],
        "verdict": None if size_row is None else size_row["verdict"],
        "total_sent": None if summary is None else summary["total_sent"],
        "total_failed": None if summary is None else summary["total_failed"],
        "total_skipped": None if summary is None else summary["total_skipped"],
        "elapsed_seconds": elapsed,
    }
    return spark.createDataFrame([row], DAILY_RUN_DDL)


DAILY_RUN_DDL = (
    "campaign_id STRING, run_date DATE, status STRING, latest_scored_at TIMESTAMP, audience_size BIGINT, "
    "baseline DOUBLE, verdict STRING, total_sent BIGINT, total_failed BIGINT, total_skipped BIGINT, "
    "elapsed_seconds DOUBLE"
)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def record_run(spark: SparkSession, history_path: str, seed_history: DataFrame | None,
               summaries: DataFrame) -> DataFrame:
    """Append summaries whose ``(campaign_id, run_date)`` is not yet reported.

    The history at ``history_path`` starts as a copy of ``seed_history`` the
    first time. The first write of a key wins, so a rerun is a no-op. Each call writes
    a folder of its own, so runs of different campaigns don't disturb each other.
    Returns the stored history with its ``report_key``.
    """
    stored = read_history(spark, history_path)
    if stored is None:
        base = seed_history if seed_history is not None else spark.createDataFrame(
            [], "campaign_id STRING, run_date DATE, audience_size BIGINT, total_sent BIGINT, "
                "total_failed BIGINT, total_skipped BIGINT, elapsed_seconds DOUBLE")
        base.select(*reports.HISTORY_COLUMNS).write.mode("ignore").parquet(f"{history_path}/load=first")
        stored = spark.read.parquet(history_path)
    reports.new_reports(stored, summaries).write.parquet(f"{history_path}/load={uuid.uuid4()}")
    return reports.with_report_key(spark.read.parquet(history_path))
