"""Campaign jobs over a folder of tables: snapshot, plan, deliver, ledger, report.

Jobs that store tables write into a fresh folder under the session's
checkpoint folder and return a read of what they stored. The delivering jobs
use ``dry_run_sender`` unless a real provider client is passed: it accepts
every batch without contacting anyone, so the whole flow (plan, batches, log,
ledger, summary) runs end to end over the given tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.time import as_date
from audience_engine.operators import delivery, ledger, planning, reports, snapshots
from audience_engine.operators.backfill import audience_ranges, scored_members
from audience_engine.operators.recipient_report import merge_log
from audience_engine.operators.replay import replay_campaign
from audience_engine.plans import runs
from audience_engine.plans.audience import DEFAULT_RUN_DATE, DEFAULT_THRESHOLD, _audience, _scored, _tables
from audience_engine.sources.ledger_files import checked_documents, import_ledger
from audience_engine.sources.tables import Tables
from audience_engine.sources.workspace import new_work_dir

DEFAULT_CAMPAIGN = "winback_sms_2025"
SHADOW_CAMPAIGN = "winback_sms_v3_shadow"
PLAN_COLUMNS = ["renter_id", "predicted_conversion_probability", "disposition", "batch_id"]


def known_sends(t: Tables, campaign_id: str | None = None) -> DataFrame:
    """Every ``(campaign_id, renter_id)`` already sent, or those of one campaign:
    logged successes plus the pairs of valid legacy ledger documents. Before a
    first run neither table need exist."""
    log = t.or_empty("delivery_log")
    legacy, _ = import_ledger(t.or_empty("sent_ledger_docs"))
    if campaign_id is not None:
        mine = F.col("campaign_id") == F.lit(campaign_id)
        log, legacy = log.where(mine), legacy.where(mine)
    return ledger.sent_pairs(log).unionByName(legacy).distinct()


def audience_snapshot(spark: SparkSession, tables_dir: str, campaign_id: str = DEFAULT_CAMPAIGN,
                      run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                      snapshot_root: str | None = None) -> DataFrame:
    """Store the scored audience as the campaign's snapshot for the run date,
    replacing any earlier one, and return the stored rows."""
    t = _tables(spark, tables_dir)
    root = snapshot_root or new_work_dir(spark, "audience_snapshot")
    path = snapshots.write_snapshot(_scored(t, run_date, threshold, "sms"), root, campaign_id, run_date)
    return spark.read.parquet(path)


def _saved_plan(spark: SparkSession, t: Tables, campaign_id: str, run_date, threshold: float,
                batch_size: int) -> DataFrame:
    planning.check_batch_size(batch_size)
    sent_ids = known_sends(t, campaign_id).select("renter_id")
    plan = planning.plan_sends(_scored(t, run_date, threshold, "sms"), sent_ids, runs.scored_order(),
                               batch_size=batch_size)
    return runs.save(plan, new_work_dir(spark, "plan_sends"))


def plan_sends(spark: SparkSession, tables_dir: str, campaign_id: str = SHADOW_CAMPAIGN,
               run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
               batch_size: int = 100) -> DataFrame:
    """Label the day's scored recipients for a campaign and number pending
    ones into ordered batches; the plan is saved before it is returned."""
    t = _tables(spark, tables_dir)
    return _saved_plan(spark, t, campaign_id, run_date, threshold, batch_size).select(*PLAN_COLUMNS)


def send_batch_payloads(spark: SparkSession, tables_dir: str, campaign_id: str = SHADOW_CAMPAIGN,
                        run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                        batch_size: int = 100) -> DataFrame:
    """The ordered recipient list of each pending batch of the saved plan."""
    t = _tables(spark, tables_dir)
    plan = _saved_plan(spark, t, campaign_id, run_date, threshold, batch_size)
    return planning.batch_payloads(plan, campaign_id)


def seeded_paths(spark: SparkSession, t: Tables, job: str, send_batch: Callable,
                 state_dir: str | None, campaign_id: str | None = None) -> runs.CampaignPaths:
    """Where a sending job keeps its ledger and log, with the campaign's earlier sends in it.

    A real client needs a lasting ``state_dir``, or the next call would contact
    the same people again. A dry run contacts nobody, so it gets a folder of its
    own and may not mark people as sent in a lasting one.
    """
    dry = send_batch is delivery.dry_run_sender
    if not dry and not state_dir:
        raise ValueError("name a state_dir that later runs use too, or people are contacted again")
    if dry and state_dir:
        raise ValueError("a dry run contacts nobody and may not write to a state_dir")
    paths = runs.CampaignPaths(state_dir or new_work_dir(spark, job))
    ledger.record_sent(spark, paths.ledger, known_sends(t, campaign_id), campaign_id)
    return paths


def deliver_batches(spark: SparkSession, tables_dir: str, campaign_id: str = SHADOW_CAMPAIGN,
                    run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                    batch_size: int = 100, send_batch: Callable = delivery.dry_run_sender,
                    concurrency: int = 4, state_dir: str | None = None) -> DataFrame:
    """Send the planned batches from the executors and return the run's log:
    one row per recipient, sent, failed or skipped."""
    t = _tables(spark, tables_dir)
    paths = seeded_paths(spark, t, "deliver_batches", send_batch, state_dir, campaign_id)
    summary = runs.send_campaign(spark, _scored(t, run_date, threshold, "sms"), campaign_id, run_date,
                                 send_batch, paths, batch_size=batch_size, concurrency=concurrency)
    return delivery.read_log(spark, paths.run_log(summary.first()["run_id"]))


def send_campaign(spark: SparkSession, tables_dir: str, campaign_id: str = DEFAULT_CAMPAIGN,
                  run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                  batch_size: int = 100, send_batch: Callable = delivery.dry_run_sender,
                  state_dir: str | None = None) -> DataFrame:
    """Plan, deliver, record the ledger and summarise one campaign's sends."""
    t = _tables(spark, tables_dir)
    paths = seeded_paths(spark, t, "send_campaign", send_batch, state_dir, campaign_id)
    return runs.send_campaign(spark, _scored(t, run_date, threshold, "sms"), campaign_id, run_date,
                              send_batch, paths, batch_size=batch_size)


def guarded_campaign_run(spark: SparkSession, tables_dir: str, campaign_id: str = SHADOW_CAMPAIGN,
                         run_date=DEFAULT_RUN_DATE, sender_for: Callable[[int], Callable] | None = None,
                         state_dir: str | None = None, **options) -> DataFrame:
    """Send the day's unscored audience, one run at a time, and stop while the provider is down.

    ``sender_for`` gives the provider client of each try. See ``runs.guarded_run`` for the
    ``options`` and the columns.
    """
    t = _tables(spark, tables_dir)
    client = delivery.dry_run_sender if sender_for is None else sender_for
    paths = seeded_paths(spark, t, "guarded_campaign_run", client, state_dir, campaign_id)
    return runs.guarded_run(spark, _audience(t, run_date, "sms"), campaign_id, run_date,
                            sender_for or (lambda _: delivery.dry_run_sender), paths,
                            order=runs.unscored_order(), **options)


def _history(spark: SparkSession, t: Tables, paths: runs.CampaignPaths) -> DataFrame:
    """The runs that earlier calls stored, or the given history before the first."""
    stored = runs.read_history(spark, paths.history)
    return t.or_empty("campaign_runs") if stored is None else stored


def daily_reactivation_run(spark: SparkSession, tables_dir: str, campaign_id: str = DEFAULT_CAMPAIGN,
                           run_date=DEFAULT_RUN_DATE, threshold: float = DEFAULT_THRESHOLD,
                           send_batch: Callable = delivery.dry_run_sender,
                           on_stop: str = "report", state_dir: str | None = None) -> DataFrame:
    """The whole daily run for one campaign; returns its status row."""
    t = _tables(spark, tables_dir)
    paths = seeded_paths(spark, t, "daily_reactivation_run", send_batch, state_dir, campaign_id)
    return runs.daily_run(
        spark, campaign_id=campaign_id, run_date=run_date, scores=t.renter_send_scores,
        build_audience=lambda: _scored(t, run_date, threshold, "sms"), history=_history(spark, t, paths),
        send_batch=send_batch, paths=paths, on_stop=on_stop,
    )


def import_sent_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs listed by the valid legacy ledger documents."""
    pairs, _ = import_ledger(_tables(spark, tables_dir).sent_ledger_docs)
    return pairs


def import_sent_ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy ledger documents set aside as invalid, with the reason."""
    _, quarantine = import_ledger(_tables(spark, tables_dir).sent_ledger_docs)
    return quarantine


def record_sent_ledger(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Bring the sent ledger up to date from the log and the legacy documents."""
    t = _tables(spark, tables_dir)
    path = ledger_path or new_work_dir(spark, "record_sent_ledger")
    return ledger.record_sent(spark, path, known_sends(t))


def recover_sent_ledger(spark: SparkSession, tables_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Complete the sent ledger from every trace of a contact, after a crash or lost log rows;
    return each pair with where it was found."""
    t = _tables(spark, tables_dir)
    path = ledger_path or new_work_dir(spark, "recover_sent_ledger")
    traces = runs.save(ledger.contact_traces(known_sends(t), t.or_empty("message_log"), t.or_empty("provider_export")),
                       new_work_dir(spark, "contact_traces"))
    ledger.record_sent(spark, path, traces)
    return traces


def recipient_report(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Merge the delivery log into the reporting table of recipients; return the table."""
    path = report_path or new_work_dir(spark, "recipient_report")
    return merge_log(_tables(spark, tables_dir).delivery_log, path)


def campaign_replay(spark: SparkSession, tables_dir: str, first="2025-04-01", last="2025-06-30",
                    threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """What a new campaign's daily runs from ``first`` to ``last`` would have sent."""
    t = _tables(spark, tables_dir)
    f, l_ = as_date(first), as_date(last)
    ranges = audience_ranges(t.renter_profiles, t.renter_activity, t.suppression_list, f, l_)
    members = runs.save(scored_members(ranges, t.renter_send_scores, f, l_, threshold),
                        new_work_dir(spark, "campaign_replay"))
    return replay_campaign(members, f, l_)


def export_sent_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON ledger document per campaign with sorted distinct ids."""
    return ledger.export_ledger(known_sends(_tables(spark, tables_dir)))


def write_sent_ledger_documents(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> str:
    """Write the sent ledger as one JSON ledger document per campaign, in ordered
    text parts under ``out_path/campaign_id=<id>/``; returns the folder."""
    path = out_path or new_work_dir(spark, "sent_ledger_documents")
    ledger.write_ledger_documents(known_sends(_tables(spark, tables_dir)), path)
    return path


def record_run_report(spark: SparkSession, tables_dir: str, history_path: str | None = None) -> DataFrame:
    """Add per-run outcome counts to the run history; existing keys are kept."""
    t = _tables(spark, tables_dir)
    path = history_path or new_work_dir(spark, "record_run_report")
    return runs.record_run(spark, path, t.campaign_runs, reports.run_outcome_counts(t.delivery_log))


def legacy_ledger_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign: legacy ledger pairs against logged sends, and sends before
    the legacy cutoff that the legacy files miss."""
    t = _tables(spark, tables_dir)
    legacy, _ = import_ledger(t.sent_ledger_docs)
    cutoff = checked_documents(t.sent_ledger_docs).where("_check.valid").agg(F.max("written_at")).first()[0]
    return ledger.legacy_ledger_gaps(legacy, cutoff, t.delivery_log)
