"""The recipient-level reporting table: one row per campaign, run date and renter.

Each load of log rows is reduced to one row per key and merged with what is stored for its run
dates. The merged dates are written to a folder of the load, and a small log names the newest load
of every date. Dates that a load doesn't hold are neither read nor written. One load at a time is
assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.sources.versions import new_version_id

KEY = ["campaign_id", "run_date", "renter_id"]
COLUMNS = [*KEY, "outcome", "run_id", "batch_id", "sent_at"]
REPORT_DDL = ("campaign_id STRING, run_date DATE, renter_id STRING, outcome STRING, run_id STRING, "
              "batch_id BIGINT, sent_at TIMESTAMP")
LOADS_DDL = "run_date DATE, load STRING"
OUTCOMES = ["sent", "failed", "skipped"]


def one_per_recipient(log: DataFrame) -> DataFrame:
    """The row that counts for each recipient of a run date: a sent one before a failed one before
    a skipped one, then the earliest, then the smallest batch and run."""
    rank = F.array_position(F.lit(OUTCOMES), F.col("outcome"))
    order = F.struct(rank.alias("rank"), "sent_at", F.col("batch_id").isNull().alias("unbatched"), "batch_id",
                     "run_id", "outcome")
    rows = log.where(F.col("renter_id").isNotNull() & F.col("outcome").isin(OUTCOMES))
    return rows.groupBy(*KEY).agg(F.min(order).alias("row")).select(*KEY, *[f"row.{c}" for c in COLUMNS[3:]])


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored table (empty before the first load)."""
    try:
        loads = spark.read.schema(LOADS_DDL).parquet(f"{path}/_loads")
        rows = spark.read.schema(f"{REPORT_DDL}, load STRING").parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], REPORT_DDL)
    newest = loads.groupBy("run_date").agg(F.max("load").alias("load"))
    return rows.join(newest, ["run_date", "load"], "left_semi").select(*COLUMNS)


def merge_log(log: DataFrame, path: str) -> DataFrame:
    """Merge log rows into the reporting table at ``path``; return the table."""
    spark = log.sparkSession
    new = one_per_recipient(log)
    dates = new.select("run_date").distinct()
    merged = one_per_recipient(new.unionByName(read_report(spark, path).join(dates, "run_date", "left_semi")))
    load = new_version_id()
    merged.repartition("run_date", "renter_id").write.mode("errorifexists").partitionBy("run_date").parquet(
        f"{path}/load={load}"
    )
    written = spark.read.schema(REPORT_DDL).parquet(f"{path}/load={load}").select("run_date").distinct()
    written.withColumn("load", F.lit(load)).coalesce(1).write.mode("append").parquet(f"{path}/_loads")
    return read_report(spark, path)
