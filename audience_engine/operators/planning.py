"""Send planning: label each recipient and number pending ones into batches.

Batches must be exact on any partitioning: pending rows are ranked from 0 in
send order and ``batch_id = rank div batch_size``, so only the last batch is
short. A global ``row_number`` would put every row in one task, and numbering
inside each partition leaves a short batch per partition. Instead the
labelled rows, pending first, are range-partitioned on the send order (Spark
samples the boundaries), sorted within each range and checkpointed so
positions are fixed and the audience is computed once; each range's count of
pending rows gives its offset, and a pending row's rank is its range's offset
plus its position in the range. The offsets table has one row per range, so
broadcasting it is bounded by the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DISPOSITIONS = ("pending", "already_sent", "duplicate", "missing_renter_id")

#: Low 33 bits of ``monotonically_increasing_id`` are the row's position in its partition.
POSITION_MASK = (1 << 33) - 1


def check_batch_size(batch_size: int) -> int:
    if not isinstance(batch_size, int) or isinstance(batch_size, bool) or batch_size <= 0:
        raise ValueError(f"batch_size must be a positive integer, got {batch_size!r}")
    return batch_size


def rank_in_order(df: DataFrame, order: list[Column], num_ranges: int | None = None,
                  counted: Column | None = None) -> DataFrame:
    """``df`` with ``send_rank``: 0, 1, 2, ... in ``order``, exact and gap-free.

    ``order`` must be a total order over the rows (add a unique key last).
    With ``counted``, only rows where it is true are ranked (others get NULL);
    ``order`` must then put those rows first. The range-partitioned rows are
    checkpointed to the session's checkpoint folder, so positions cannot
    change if a task is recomputed, and the input is computed only once.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    flag = F.lit(True) if counted is None else counted
    ranged = (
        df.withColumn("_counted", flag)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_MASK)))
        .checkpoint(eager=True)
    )
    counts = ranged.where("_counted").groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.when(F.col("_counted"), F.col("_offset") + F.col("_pos"))
    return (
        ranged.join(F.broadcast(offsets), "_range", "left")
        .withColumn("send_rank", rank.cast("bigint"))
        .drop("_range", "_pos", "_offset", "_counted")
    )


def running_count(df: DataFrame, order: list[Column], flag: Column, name: str,
                  num_ranges: int | None = None) -> DataFrame:
    """``df`` with ``name``: how many rows up to and including this one, in
    ``order``, have ``flag`` true (a NULL flag counts as false).

    ``order`` must be a total order over the rows. As in ``rank_in_order``,
    the rows are range-partitioned on ``order`` and checkpointed; each range's
    flagged rows give its offset, and a running sum inside the range adds the
    rest. One key spanning many ranges is spread over their tasks.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_flag", F.coalesce(flag.cast("int"), F.lit(0)))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(POSITION_MASK)))
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_range").agg(F.sum("_flag").alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_range").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_local", F.sum("_flag").over(local))
        .join(F.broadcast(offsets), "_range", "left")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_flag", "_range", "_pos", "_offset", "_local")
    )


def label_recipients(
    recipients: DataFrame, ledger_ids: DataFrame, order: list[Column], *, dedupe: bool = True
) -> DataFrame:
    """Add ``disposition``: ``missing_renter_id`` for a NULL id, else
    ``already_sent`` for ids in ``ledger_ids``, else ``duplicate`` for a repeat
    of an id seen earlier in ``order`` (only when ``dedupe``), else ``pending``."""
    sent = ledger_ids.select("renter_id").where(F.col("renter_id").isNotNull()).distinct()
    sent = sent.withColumn("_in_ledger", F.lit(True))
    with_id = recipients.where(F.col("renter_id").isNotNull()).join(sent, "renter_id", "left")
    if dedupe:
        first = Window.partitionBy("renter_id").orderBy(*order)
        with_id = with_id.withColumn("_copy", F.row_number().over(first))
    else:
        with_id = with_id.withColumn("_copy", F.lit(1))
    disposition = (
        F.when(F.col("_in_ledger").isNotNull(), F.lit("already_sent"))
        .when(F.col("_copy") > 1, F.lit("duplicate"))
        .otherwise(F.lit("pending"))
    )
    labelled = with_id.withColumn("disposition", disposition).drop("_in_ledger", "_copy")
    missing = recipients.where(F.col("renter_id").isNull()).withColumn(
        "disposition", F.lit("missing_renter_id")
    )
    return labelled.unionByName(missing)


def plan_sends(
    recipients: DataFrame,
    ledger_ids: DataFrame,
    order: list[Column],
    *,
    batch_size: int = 100,
    dedupe: bool = True,
    num_ranges: int | None = None,
    probe: bool = False,
) -> DataFrame:
    """Label ``recipients`` and number the pending ones into ordered batches. With ``probe``,
    the first recipient is a batch of their own.

    Returns the input columns plus ``disposition``, ``send_rank`` and
    ``batch_id`` (both NULL unless pending). ``order`` is the send order; it is
    completed with the id so ranks are total.
    """
    check_batch_size(batch_size)
    order = list(order) + [F.col("renter_id").asc_nulls_last()]
    labelled = label_recipients(recipients, ledger_ids, order, dedupe=dedupe)
    pending = F.col("disposition") == "pending"
    ranked = rank_in_order(labelled, [pending.desc()] + order, num_ranges, counted=pending)
    place = F.col("send_rank") + (batch_size - 1 if probe else 0)
    return ranked.withColumn("batch_id", F.floor(place / F.lit(batch_size)).cast("bigint"))


def batch_payloads(plan: DataFrame, campaign_id: str,
                   fields: tuple[str, ...] = ("renter_id", "email", "phone")) -> DataFrame:
    """One row per pending batch: ``campaign_id, batch_id, batch_size, recipients``.

    ``recipients`` is the batch's ``fields`` in send order. A batch has at most
    ``batch_size`` rows, so each group is small.
    """
    item = F.struct(F.col("send_rank").alias("_rank"), *[F.col(f) for f in fields])
    grouped = (
        plan.where(F.col("disposition") == "pending")
        .groupBy("batch_id")
        .agg(F.array_sort(F.collect_list(item)).alias("_items"))
    )
    recipients = F.transform("_items", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return grouped.select(
        F.lit(campaign_id).cast("string").alias("campaign_id"),
        "batch_id",
        F.size("_items").cast("int").alias("batch_size"),
        recipients.alias("recipients"),
    )
