"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.sources.workspace import new_work_dir

#: One document in this many is kept out of training, chosen by its id.
FOLDS = 5


#: Rows that go to a Python worker at a time. Texts and pages are long, so Spark's 10,000 take much memory.
ROWS_AT_ONCE = 2000


def send_short_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    send_short_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the documents that no model may learn from. A null id is never
    held out, and ``learnable`` leaves it out of training too."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learnable(doc_id: Column) -> Column:
    return doc_id.isNotNull() & ~held_out(doc_id)


#: Size of the filter that ``only_possible`` sends to every task (4 MB), whatever the data.
FILTER_BITS = 1 << 25
BITMAP_BITS = 32_768


def only_possible(rows: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """``rows`` without most of those whose ``column`` is not in ``wanted``.

    A join with ``wanted`` then shuffles little more than it returns. The hashes of the
    wanted keys are marked in a filter of fixed size: no row that joins is lost, and with
    very many keys fewer of the others are left out.
    """
    place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    marked = np.zeros(FILTER_BITS // 8, np.uint8)
    width = BITMAP_BITS // 8
    bitmaps = wanted.groupBy(F.floor(place / BITMAP_BITS).alias("part")).agg(
        F.bitmap_construct_agg(place % BITMAP_BITS).alias("bits")
    )
    for row in bitmaps.collect():
        marked[row["part"] * width : (row["part"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    sent = rows.sparkSession.sparkContext.broadcast(marked)

    @F.arrow_udf("boolean")
    def possible(places: pa.Array) -> pa.Array:
        at = places.to_numpy()
        return pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return rows.where(possible(place))


ship_by_value(__name__)
