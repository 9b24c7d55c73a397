"""The sent ledger: who has already received each campaign.

The ledger is an append-only Parquet table of ``(campaign_id, renter_id)``
partitioned by campaign, so planning one campaign reads only its partition.
Appends are anti-joined against what is stored, so a rerun adds nothing and
the ledger never loses a pair. Only successful sends enter it: failed
recipients are tried again on a later run. Different campaigns may be written
at the same time, but each by one writer, which its claim makes sure of.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.schemas import LEDGER_DDL

KEYS = ["campaign_id", "renter_id"]


def sent_pairs(delivery_log: DataFrame) -> DataFrame:
    """Distinct ``(campaign_id, renter_id)`` of successful sends with an id."""
    return (
        delivery_log.where((F.col("outcome") == "sent") & F.col("renter_id").isNotNull())
        .select(*KEYS)
        .distinct()
    )


def read_ledger(spark: SparkSession, path: str, campaign_id: str | None = None) -> DataFrame:
    """The stored ledger (empty if nothing was written yet), optionally one campaign."""
    try:
        ledger = spark.read.schema(LEDGER_DDL).parquet(path)
        ledger.inputFiles()
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        ledger = spark.createDataFrame([], LEDGER_DDL)
    ledger = ledger.select(*KEYS)
    if campaign_id is not None:
        ledger = ledger.where(F.col("campaign_id") == F.lit(campaign_id))
    return ledger


def record_sent(spark: SparkSession, path: str, pairs: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Append the pairs not yet in the ledger at ``path``; return the ledger.

    With ``campaign_id``, only that campaign's pairs are considered and only
    its ledger partition is read. Empty input writes nothing.
    """
    existing = read_ledger(spark, path, campaign_id)
    candidates = pairs.select(*KEYS).where(F.col("renter_id").isNotNull())
    if campaign_id is not None:
        candidates = candidates.where(F.col("campaign_id") == F.lit(campaign_id))
    fresh = candidates.distinct().join(existing, KEYS, "left_anti")
    if campaign_id is None:
        fresh.repartition("campaign_id", "renter_id").write.mode("append").partitionBy("campaign_id").parquet(path)
    else:  # its own folder, since writers of one folder would remove each other's unfinished files
        fresh.select("renter_id").write.mode("append").parquet(f"{path}/campaign_id={quote(campaign_id, safe='')}")
    return read_ledger(spark, path, campaign_id)


def contact_traces(recorded: DataFrame, message_log: DataFrame, provider_export: DataFrame) -> DataFrame:
    """Every pair that left a trace of a contact, and where.

    Columns: ``campaign_id, renter_id, in_ledger, in_message_log, in_provider_export``. The
    provider accepted every message that it or we have a record of, whatever became of it.
    """
    sources = {"in_ledger": recorded, "in_message_log": message_log, "in_provider_export": provider_export}
    parts = [
        df.where(F.col("renter_id").isNotNull()).select(*KEYS, *[F.lit(c == name).alias(c) for c in sources])
        for name, df in sources.items()
    ]
    traces = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return traces.groupBy(*KEYS).agg(*[F.bool_or(c).alias(c) for c in sources])


def export_ledger(ledger: DataFrame) -> DataFrame:
    """One JSON ledger document per campaign with its sorted distinct ids.

    Columns: ``campaign_id, renter_ids, document``. The file format holds a
    campaign's whole id list in one document, so each list is gathered into
    one row after a distributed ``distinct``; ``write_ledger_documents``
    writes the same documents to storage without gathering them. Pairs
    without a campaign have no document key and are left out.
    """
    grouped = (
        ledger.select(*KEYS)
        .where(F.col("campaign_id").isNotNull() & F.col("renter_id").isNotNull())
        .distinct()
        .groupBy("campaign_id")
        .agg(F.array_sort(F.collect_list("renter_id")).alias("renter_ids"))
    )
    return grouped.select(
        "campaign_id",
        "renter_ids",
        F.to_json(F.create_map(F.col("campaign_id"), F.col("renter_ids"))).alias("document"),
    )


def _json_string(col: str):
    """``col`` as a JSON string literal, quotes and escapes included."""
    return F.regexp_extract(F.to_json(F.array(F.col(col))), r"^\[(.*)\]$", 1)


def write_ledger_documents(ledger: DataFrame, path: str, num_ranges: int | None = None) -> None:
    """Write each campaign's JSON ledger document as ordered text parts.

    ``path/campaign_id=<id>/`` gets part files which, joined in file-name
    order, form ``{"<campaign_id>": [<distinct ids in code-point order>]}``.
    The lines are range-partitioned on ``(campaign_id, renter_id)``, so a
    campaign holding a large share of the ledger is written by many tasks
    and no row carries its whole id list. The per-campaign minimum id says
    which line goes without a leading comma; that table has one row per
    campaign, and adaptive execution broadcasts it when it is small.
    """
    spark = ledger.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = (
        ledger.select(*KEYS)
        .where(F.col("campaign_id").isNotNull() & F.col("renter_id").isNotNull())
        .distinct()
    )
    first = pairs.groupBy("campaign_id").agg(F.min("renter_id").alias("_first"))
    comma = F.when(F.col("renter_id") == F.col("_first"), F.lit("")).otherwise(F.lit(","))
    ids = pairs.join(first, "campaign_id").select(
        "campaign_id", F.lit(1).alias("_section"), "renter_id",
        F.concat(comma, _json_string("renter_id")).alias("value"),
    )
    edges = [
        first.select("campaign_id", F.lit(0).alias("_section"), F.lit(None).cast("string").alias("renter_id"),
                     F.concat(F.lit("{"), _json_string("campaign_id"), F.lit(": [")).alias("value")),
        first.select("campaign_id", F.lit(2).alias("_section"), F.lit(None).cast("string").alias("renter_id"),
                     F.lit("]}").alias("value")),
    ]
    order = ["campaign_id", "_section", "renter_id"]
    (
        ids.unionByName(edges[0]).unionByName(edges[1])
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select("campaign_id", "value")
        .write.partitionBy("campaign_id")
        .mode("errorifexists")
        .text(path)
    )


def legacy_ledger_gaps(legacy_pairs: DataFrame, cutoff, delivery_log: DataFrame) -> DataFrame:
    """Audit the legacy ledger against the delivery log, per campaign.

    ``cutoff`` is the newest write time of a valid legacy document (``None``
    when there is none). Columns: ``campaign_id, legacy_pairs, logged_pairs,
    in_both, legacy_only`` (listed as sent but never logged as sent) and
    ``missed_before_cutoff`` (logged as sent before the cutoff but absent from
    the legacy ledger: people a rerun from the legacy files alone would
    contact again).
    """
    logged = (
        delivery_log.where((F.col("outcome") == "sent") & F.col("renter_id").isNotNull())
        .groupBy(*KEYS)
        .agg(F.min("sent_at").alias("first_sent"))
    )
    legacy = legacy_pairs.select(*KEYS).distinct().withColumn("_legacy", F.lit(True))
    both = logged.join(legacy, KEYS, "full_outer")
    before_cutoff = F.lit(False) if cutoff is None else F.col("first_sent") <= F.lit(cutoff).cast("timestamp")
    in_log = F.col("first_sent").isNotNull()
    in_legacy = F.col("_legacy").isNotNull()
    return both.groupBy("campaign_id").agg(
        F.count_if(in_legacy).cast("bigint").alias("legacy_pairs"),
        F.count_if(in_log).cast("bigint").alias("logged_pairs"),
        F.count_if(in_log & in_legacy).cast("bigint").alias("in_both"),
        F.count_if(in_legacy & ~in_log).cast("bigint").alias("legacy_only"),
        F.count_if(in_log & ~in_legacy & before_cutoff).cast("bigint")
        .alias("missed_before_cutoff"),
    )
