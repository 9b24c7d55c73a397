"""Audits that follow messages between our logs, the provider and the suppression list.

Each log can repeat rows, which count once. Every audit brings its tables together on
their own keys, after each was reduced to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audience_engine.functions.columns import is_success
from audience_engine.operators.delivery_metrics import distinct_batches, sent_rows


def reconcile_messages(message_log: DataFrame, provider_export: DataFrame) -> DataFrame:
    """Every message by the provider's id, from our log to its reported fate.

    ``result`` is ``unreported`` if only our log has it, ``unlogged`` if only the
    provider has it, ``mismatch`` if the two name different campaigns or renters, else
    ``delivered`` or ``undelivered``. Rows without a message id cannot be followed.
    """
    once = lambda rows: rows.where(F.col("message_id").isNotNull()).dropDuplicates(["message_id"])
    ours = once(message_log).select("message_id", F.struct("*").alias("o"))
    theirs = once(provider_export).select("message_id", F.struct("*").alias("t"))
    same = F.col("o.campaign_id").eqNullSafe(F.col("t.campaign_id")) & F.col("o.renter_id").eqNullSafe(
        F.col("t.renter_id")
    )
    result = (
        F.when(F.col("t").isNull(), "unreported")
        .when(F.col("o").isNull(), "unlogged")
        .when(~same, "mismatch")
        .when(F.lower(F.trim(F.col("t.status"))) == "delivered", "delivered")
        .otherwise("undelivered")
    )
    known = lambda c: F.when(F.col("o").isNull(), F.col(f"t.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
    return ours.join(theirs, "message_id", "full_outer").select(
        "message_id", known("campaign_id"), known("renter_id"), "o.run_id", "o.batch_id", "o.accepted_at",
        "t.reported_at", result.alias("result"),
    )


def delivery_log_gaps(send_batches: DataFrame, delivery_log: DataFrame, message_log: DataFrame) -> DataFrame:
    """Batches that lost their recipient or message rows, and such rows without a batch.

    ``recipients`` is the batch's size where its rows are lost, else the number of rows
    that have no batch. Skipped recipients never had one and are no gap.
    """
    key = ["run_id", "batch_id"]
    batches = distinct_batches(send_batches).select(
        *key, F.struct(F.col("batch_size").cast("bigint").alias("size"), is_success("status_code").alias("ok")).alias("b")
    )
    skipped = F.col("batch_id").isNull() & F.col("outcome").eqNullSafe(F.lit("skipped"))
    recipients = delivery_log.where(~skipped).distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("r"))
    messages = message_log.dropDuplicates(["message_id"]).groupBy(*key).agg(F.count(F.lit(1)).alias("m"))
    b, r, m = F.col("b"), F.col("r"), F.col("m")
    gaps = [
        ("no_recipients", b.isNotNull() & r.isNull(), b["size"]),
        ("no_messages", b.isNotNull() & b["ok"] & m.isNull(), b["size"]),
        ("recipients_without_batch", b.isNull() & r.isNotNull(), r),
        ("messages_without_batch", b.isNull() & m.isNotNull(), m),
    ]
    found = F.array_compact(F.array(*[
        F.when(is_gap, F.struct(F.lit(name).alias("gap"), n.alias("recipients"))) for name, is_gap, n in gaps
    ]))
    return (
        batches.join(recipients, key, "full_outer").join(messages, key, "full_outer")
        .select(*key, F.explode(found).alias("g")).select(*key, "g.gap", "g.recipients")
    )


def sends_after_suppression(delivery_log: DataFrame, suppression: DataFrame) -> DataFrame:
    """Renters who were sent a campaign later than their first suppression, with
    the number and time of those sends. A send at the same instant is allowed."""
    first = (
        suppression.where(F.col("renter_id").isNotNull() & F.col("suppressed_at").isNotNull())
        .groupBy("renter_id").agg(F.min("suppressed_at").alias("suppressed_at"))
    )
    return (
        sent_rows(delivery_log).join(first, "renter_id").where(F.col("sent_at") > F.col("suppressed_at"))
        .groupBy("campaign_id", "renter_id", "suppressed_at")
        .agg(F.count(F.lit(1)).alias("sends"), F.min("sent_at").alias("first_sent_at"),
             F.max("sent_at").alias("last_sent_at"))
    )
