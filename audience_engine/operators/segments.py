"""Multi-segment runs: one audience per registry entry, in one Spark plan.

A registry row names a campaign, a template (scored or unscored), a score
table ``dataset.table``, an optional model-version pin, a threshold, a
freshness SLA in hours and a policy for missing scores (``wait``, ``skip``,
``fallback_unscored``).

The registry stays a table of any length. The latest score is picked once per
renter and pin, and the segments that use the pin are attached afterwards, with
renters spread over salts because many segments share a pin. One segment's
outcome never changes another's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.columns import usable_score
from audience_engine.functions.time import as_date, as_instant, date_lit, date_range_if_present, on_day, ts_lit
from audience_engine.operators.audience import AUDIENCE_COLUMNS
from audience_engine.operators.gates import size_verdict
from audience_engine.operators.planning import check_batch_size, rank_in_order
from audience_engine.operators.scoring import P, SCORE_COLUMNS, latest_per_key

POLICIES = ("wait", "skip", "fallback_unscored")
SCORED_TEMPLATE = "sql/audience_scored.sql"
UNSCORED_TEMPLATE = "sql/audience_unscored.sql"
REQUIRED = ["id", "campaign_id", "sql_template", "model_table", "threshold", "freshness_sla",
            "on_model_missing"]
#: Tasks over which the renters that meet one segment key are spread.
SALTS = 32
SEGMENT_AUDIENCE_COLUMNS = ["segment_id", "campaign_id"] + AUDIENCE_COLUMNS + [P, "model_version"]


def check_registry(segments: DataFrame) -> DataFrame:
    """Each registry row with ``valid`` and, when invalid, a ``reason`` naming
    the broken rules. Columns: ``id, valid, reason``."""
    same_id = F.count(F.lit(1)).over(Window.partitionBy("id"))
    rules = [(F.col(c).isNull(), f"{c} is missing") for c in REQUIRED]
    rules += [
        (F.col("id").isNotNull() & (same_id > 1), "id is not unique"),
        (~F.coalesce(F.col("threshold").between(0.0, 1.0), F.lit(True)), "threshold outside [0, 1]"),
        (~F.coalesce(F.col("freshness_sla") > 0, F.lit(True)), "freshness_sla not positive"),
        (~F.coalesce(F.col("on_model_missing").isin(*POLICIES), F.lit(True)), "unknown on_model_missing"),
        (~F.coalesce(F.col("model_table").rlike(r"^[^.]+\.[^.]+$"), F.lit(True)),
         "model_table is not dataset.table"),
    ]
    reason = F.concat_ws("; ", *[F.when(cond, F.lit(text)) for cond, text in rules])
    return segments.select(
        "id", F.when(reason == "", F.lit(None)).otherwise(reason).alias("reason")
    ).select("id", F.col("reason").isNull().alias("valid"), "reason")


def valid_segments(segments: DataFrame) -> DataFrame:
    """Registry rows that pass ``check_registry``, with ``table`` = the part of
    ``model_table`` after the dot."""
    checked = check_registry(segments).where("valid").select(F.col("id").alias("_vid"))
    valid = segments.join(checked, segments["id"] == checked["_vid"], "left_semi")
    return valid.withColumn("table", F.substring_index("model_table", ".", -1))


def _scored_on(scores: DataFrame, run_date: dt.date | str) -> Column:
    d = as_date(run_date)
    return date_range_if_present(scores, "score_date", d, d) & on_day("scored_at", d)


def score_availability(score_tables: dict[str, DataFrame], run_date: dt.date | str) -> DataFrame:
    """Model versions with rows on ``run_date``, per named score table."""
    parts = [
        df.where(_scored_on(df, run_date)).groupBy("model_version").agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(name).alias("_table"), "model_version", "n")
        for name, df in score_tables.items()
    ]
    if not parts:
        raise ValueError("no score tables given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resolve_segments(
    segments: DataFrame,
    score_tables: dict[str, DataFrame],
    run_date: dt.date | str,
    started_at: dt.datetime | str | None = None,
    as_of: dt.datetime | str | None = None,
) -> DataFrame:
    """Today's action per valid segment: ``send``, ``wait``, ``fail``, ``skip``
    or ``fallback_unscored``. Columns: ``segment_id, campaign_id, fresh,
    action`` plus the registry fields the audience build needs."""
    d = as_date(run_date)
    start = as_instant(started_at) if started_at else dt.datetime(d.year, d.month, d.day, 5,
                                                                  tzinfo=dt.timezone.utc)
    now = as_instant(as_of) if as_of else start + dt.timedelta(hours=3)
    valid = valid_segments(segments)
    avail = score_availability(score_tables, d)
    match = (valid["table"] == avail["_table"]) & (
        valid["model_version_pin"].isNull() | (valid["model_version_pin"] == avail["model_version"])
    )
    fresh = (
        valid.join(avail, match, "left")
        .groupBy("id")
        .agg(F.max(F.col("_table").isNotNull()).alias("fresh"))
    )
    deadline = F.timestamp_micros(
        F.lit(int(start.timestamp() * 1_000_000)) + (F.col("freshness_sla") * 3_600_000_000).cast("bigint")
    )
    action = (
        F.when((F.col("sql_template") == UNSCORED_TEMPLATE) | F.col("fresh"), F.lit("send"))
        .when(F.col("on_model_missing") == "wait",
              F.when(ts_lit(now) < deadline, F.lit("wait")).otherwise(F.lit("fail")))
        .otherwise(F.col("on_model_missing"))
    )
    return valid.join(fresh, "id").select(
        F.col("id").alias("segment_id"), "campaign_id", F.coalesce("fresh", F.lit(False)).alias("fresh"),
        action.alias("action"), "sql_template", "table", "model_version_pin", "threshold",
    )


def _salted(rows: DataFrame, segments: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` with every segment of equal ``on`` columns (NULL equals NULL).

    Many segments share one key, so each is copied to ``SALTS`` and a renter's
    rows meet them under one salt: no task gets all rows of a key.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    left = rows.withColumn("_salt", F.pmod(F.xxhash64("renter_id"), F.lit(SALTS))).alias("l")
    right = segments.select("*", salts).alias("r")
    same = F.col("l._salt") == F.col("r._salt")
    for c in on:
        same &= F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}"))
    return left.join(right, same).select(*[f"l.{c}" for c in rows.columns],
                                         *[f"r.{c}" for c in segments.columns if c not in on])


def segment_audiences(
    resolved: DataFrame,
    audience: DataFrame,
    score_tables: dict[str, DataFrame],
    run_date: dt.date | str,
) -> DataFrame:
    """Every sending segment's audience for the day, in one plan.

    Scored segments get the audience rows whose latest same-day score (under
    the segment's pin) meets the segment's threshold; unscored and fallback
    segments get all audience rows with NULL score and version. The latest
    score is picked once per renter and pin, before segments are attached, so
    the shuffle does not grow with the number of segments.
    """
    sending = resolved.where(F.col("action").isin("send", "fallback_unscored"))
    without_score = (F.col("action") == "fallback_unscored") | (F.col("sql_template") == UNSCORED_TEMPLATE)
    unscored = sending.where(without_score).select("segment_id", "campaign_id")
    out = _salted(audience, unscored, []).select(
        "segment_id", "campaign_id", *AUDIENCE_COLUMNS, F.lit(None).cast("double").alias(P),
        F.lit(None).cast("string").alias("model_version"),
    )
    scored = sending.where(~without_score).select(
        "segment_id", "campaign_id", "table", F.col("threshold").cast("double").alias("threshold"),
        F.col("model_version_pin").isNotNull().alias("_pinned"), F.col("model_version_pin").alias("_pin"),
    )
    # Each score row counts under its own version and under any version.
    keys = F.array(F.struct(F.lit(True).alias("_pinned"), F.col("model_version").alias("_pin")),
                   F.struct(F.lit(False).alias("_pinned"), F.lit(None).cast("string").alias("_pin")))
    for table, scores in sorted(score_tables.items()):
        day = scores.where(_scored_on(scores, run_date) & F.col("renter_id").isNotNull())
        keyed = day.select(*SCORE_COLUMNS, F.explode(keys).alias("_k")).select(*SCORE_COLUMNS, "_k.*")
        latest = latest_per_key(keyed, ["renter_id", "_pinned", "_pin"]).where(usable_score(P))
        rows = audience.join(latest.select("renter_id", P, "model_version", "_pinned", "_pin"), "renter_id")
        mine = scored.where(F.col("table") == F.lit(table)).drop("table")
        met = _salted(rows, mine, ["_pinned", "_pin"]).where(F.col(P) >= F.col("threshold"))
        out = out.unionByName(met.select(*SEGMENT_AUDIENCE_COLUMNS))
    return out


def plan_segment_sends(audiences: DataFrame, ledger: DataFrame, *, batch_size: int = 100) -> DataFrame:
    """Label every segment's recipients and number its pending ones into batches.

    Each segment sends in its own order, best score first, and checks the ledger of its
    own campaign. A renter in several segments of one campaign is pending in the first
    of them by ``segment_id``. All segments are ranked together over range partitions, and
    a segment's first rank is taken off, so a large segment is spread over many tasks.
    Columns: ``segment_id, campaign_id, renter_id, predicted_conversion_probability,
    disposition, batch_id``.
    """
    check_batch_size(batch_size)
    order = [F.col("segment_id"), F.col(P).desc_nulls_last(), F.col("renter_id").asc_nulls_last(),
             F.col("last_login").asc_nulls_first(), F.col("email").asc_nulls_first(),
             F.col("phone").asc_nulls_first()]
    key = ["campaign_id", "renter_id"]
    sent = ledger.select(*key).distinct().withColumn("_sent", F.lit(True))
    with_id = audiences.where(F.col("renter_id").isNotNull()).join(sent, key, "left").withColumn(
        "_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    disposition = (
        F.when(F.col("_sent"), "already_sent").when(F.col("_copy") > 1, "duplicate").otherwise("pending")
    )
    labelled = with_id.withColumn("disposition", disposition).drop("_sent", "_copy").unionByName(
        audiences.where(F.col("renter_id").isNull()).withColumn("disposition", F.lit("missing_renter_id"))
    )
    pending = F.col("disposition") == "pending"
    ranked = rank_in_order(labelled, [pending.desc(), *order], counted=pending)
    first = ranked.groupBy("segment_id").agg(F.min("send_rank").alias("_first"))
    batch = F.floor((F.col("send_rank") - F.col("_first")) / F.lit(batch_size)).cast("bigint")
    return ranked.join(first, "segment_id").select(
        "segment_id", "campaign_id", "renter_id", P, "disposition", batch.alias("batch_id")
    )


def segment_run_summary(
    resolved: DataFrame, audiences: DataFrame, history: DataFrame, run_date: dt.date | str,
    *, multiplier: float = 2.0, days: int = 14,
) -> DataFrame:
    """Per valid segment: action, audience size, campaign baseline, verdict
    (NULL unless the segment sends)."""
    d = as_date(run_date)
    sizes = audiences.groupBy("segment_id").agg(F.count(F.lit(1)).alias("_n"))
    base = (
        history.where(F.col("run_date").between(date_lit(d - dt.timedelta(days=days)),
                                                date_lit(d - dt.timedelta(days=1))))
        .groupBy("campaign_id")
        .agg(F.avg(F.col("audience_size").cast("double")).alias("baseline"))
    )
    out = resolved.select("segment_id", "campaign_id", "action").join(sizes, "segment_id", "left").join(
        base, "campaign_id", "left"
    )
    size = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    verdict = F.when(F.col("action").isin("send", "fallback_unscored"),
                     size_verdict(size, F.col("baseline"), multiplier))
    return out.select("segment_id", "campaign_id", "action", size.alias("audience_size"), "baseline",
                      verdict.alias("verdict"))


def segment_overlap(audiences: DataFrame) -> DataFrame:
    """Per sending segment: its rows, distinct renters, and renters who are
    also in another segment's audience that day (contacted more than once).

    The audiences are aggregated once per ``(segment, campaign, renter)``,
    and both the row counts and each renter's segment count come from that;
    no pairs of segments are formed. Columns:
    ``segment_id, campaign_id, audience_rows, renters, shared_renters,
    shared_share``.
    """
    per = audiences.groupBy("segment_id", "campaign_id", "renter_id").agg(F.count(F.lit(1)).alias("_rows"))
    members = per.where(F.col("renter_id").isNotNull()).select("segment_id", "renter_id").distinct()
    reach = members.groupBy("renter_id").agg(F.count(F.lit(1)).alias("_segments"))
    shared = members.join(reach, "renter_id").groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("renters"),
        F.count_if(F.col("_segments") > 1).cast("bigint").alias("shared_renters"),
    )
    rows = per.groupBy("segment_id", "campaign_id").agg(F.sum("_rows").alias("audience_rows"))
    out = rows.join(shared, "segment_id", "left").select(
        "segment_id", "campaign_id", "audience_rows",
        F.coalesce("renters", F.lit(0)).cast("bigint").alias("renters"),
        F.coalesce("shared_renters", F.lit(0)).cast("bigint").alias("shared_renters"),
    )
    return out.withColumn("shared_share", F.try_divide(F.col("shared_renters").cast("double"),
                                                        F.col("renters").cast("double")))
