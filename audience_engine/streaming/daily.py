"""Reports over a stream that are brought up to date day by day.

Each micro-batch is stored by day, and a log names it once it is complete. A refresh works out only
the days that got rows since the last one, however late those rows are, and publishes them. So its
work grows with the new rows' days and not with the whole history. A batch that is replayed after a
restart is stored again under a new attempt, of which one counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from audience_engine.sources import versions

LANDED_DDL = "epoch BIGINT, attempt STRING, day DATE"
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


def store_rows(rows: DataFrame, root: str, epoch: int, attempt: str) -> None:
    """Add rows with a ``day`` to the stored days. They count once ``log_attempt`` names them."""
    named = rows.withColumns({"epoch": F.lit(epoch).cast("bigint"), "attempt": F.lit(attempt)})
    named.hint("rebalance", "day").write.mode("append").partitionBy("day", "epoch", "attempt").parquet(f"{root}/rows")


def log_attempt(rows: DataFrame, root: str, epoch: int, attempt: str) -> None:
    days = rows.select(F.lit(epoch).cast("bigint").alias("epoch"), F.lit(attempt).alias("attempt"), "day").distinct()
    days.coalesce(1).write.mode("append").parquet(f"{root}/landed")


def start_landing(stream: DataFrame, prepare: Callable[[DataFrame], DataFrame], root: str, checkpoint: str, *,
                  available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Store ``prepare(batch)``, rows with a ``day``, for every micro-batch of ``stream``."""

    def land(batch: DataFrame, epoch: int) -> None:
        rows, attempt = prepare(batch), f"a{uuid.uuid4().hex}"
        store_rows(rows, root, epoch, attempt)
        log_attempt(rows, root, epoch, attempt)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()


def refreshed(spark: SparkSession, root: str, name: str, rows_ddl: str, report: Callable[[DataFrame], DataFrame],
              report_ddl: str) -> DataFrame:
    """The up-to-date report ``name``: ``report`` of each day's rows, with their ``day``."""
    results, dated = f"{root}/reports/{name}", f"{report_ddl}, day DATE, upto BIGINT, refresh STRING"
    landed = versions.read_if_written(spark, f"{root}/landed", LANDED_DDL)
    before = versions.read_all(spark, results, dated).agg(F.max("upto")).first()[0]
    upto = landed.agg(F.max("epoch")).first()[0]
    if upto is not None and (before is None or before < upto):
        new = landed.where((F.col("epoch") <= upto) & (F.col("epoch") > F.lit(-1 if before is None else before)))
        paths = [f"{root}/rows/day={r.day or NO_DAY}" for r in new.select("day").distinct().collect()]
        rows = spark.read.schema(f"{rows_ddl}, day DATE, epoch BIGINT, attempt STRING").option(
            "basePath", f"{root}/rows").parquet(*paths)
        complete = landed.groupBy("epoch").agg(F.min("attempt").alias("attempt"))
        found = report(rows.join(complete, ["epoch", "attempt"], "left_semi").drop("epoch", "attempt"))
        versions.publish(found.withColumns({
            "upto": F.lit(upto).cast("bigint"), "refresh": F.lit(versions.new_version_id()),
        }), results)
    newest = F.max("refresh").over(Window.partitionBy("day"))
    return versions.read_all(spark, results, dated).withColumn("_newest", newest).where(
        F.col("refresh") == F.col("_newest")).drop("upto", "refresh", "_newest")
