"""Segment registry jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audience_engine.operators import segments as seg
from audience_engine.plans.audience import DEFAULT_RUN_DATE, _audience, _tables
from audience_engine.plans.campaign import known_sends
from audience_engine.plans.runs import save
from audience_engine.sources.tables import Tables
from audience_engine.sources.workspace import new_work_dir


def score_tables(t: Tables) -> dict[str, DataFrame]:
    """Score tables a registry entry can name, by the part after the dot."""
    return {"renter_send_scores": t.renter_send_scores}


def segment_registry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each registry entry marked usable or rejected, with the broken rules."""
    return seg.check_registry(_tables(spark, tables_dir).segments)


def _resolved(t: Tables, run_date, started_at, as_of) -> DataFrame:
    return seg.resolve_segments(t.segments, score_tables(t), run_date, started_at, as_of)


def resolve_segments(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                     started_at=None, as_of=None) -> DataFrame:
    """Today's action per valid segment: send, wait, fail, skip or fall back."""
    t = _tables(spark, tables_dir)
    return _resolved(t, run_date, started_at, as_of).select("segment_id", "campaign_id", "fresh", "action")


def _audiences(t: Tables, run_date, started_at, as_of) -> tuple[DataFrame, DataFrame]:
    resolved = _resolved(t, run_date, started_at, as_of)
    audiences = seg.segment_audiences(resolved, _audience(t, run_date, "sms"), score_tables(t), run_date)
    return resolved, audiences


def segment_audiences(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                      started_at=None, as_of=None) -> DataFrame:
    """Every sending segment's audience for the day, built in one job."""
    return _audiences(_tables(spark, tables_dir), run_date, started_at, as_of)[1]


def segment_run_summary(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                        started_at=None, as_of=None) -> DataFrame:
    """Per segment: action, audience size, campaign baseline and size verdict."""
    t = _tables(spark, tables_dir)
    resolved, audiences = _audiences(t, run_date, started_at, as_of)
    return seg.segment_run_summary(resolved, audiences, t.campaign_runs, run_date)


def segment_overlap(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    started_at=None, as_of=None) -> DataFrame:
    """Per sending segment: renters also in another segment's audience that day."""
    return seg.segment_overlap(_audiences(_tables(spark, tables_dir), run_date, started_at, as_of)[1])


def segment_plan_sends(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, started_at=None,
                       as_of=None, batch_size: int = 100) -> DataFrame:
    """The send plan of every sending segment; it is saved before it is returned."""
    t = _tables(spark, tables_dir)
    _, audiences = _audiences(t, run_date, started_at, as_of)
    plan = seg.plan_segment_sends(audiences, known_sends(t), batch_size=batch_size)
    return save(plan, new_work_dir(spark, "segment_plan_sends"))
