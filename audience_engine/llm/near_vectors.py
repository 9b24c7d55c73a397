"""Near-duplicate embeddings by randomised-rotation binary codes.

Every vector is turned by a random rotation and stored as the signs of its coordinates,
with a factor that corrects for what the signs lose. A code then gives an unbiased
estimate of the cosine with any other vector and a bound on its error, and only the pairs
whose upper bound reaches the threshold are computed exactly. Pairs are looked for among
vectors that fall on the same side of a few random planes, in several tables.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table, stored
from audience_engine.llm.graphs import components

LEAST_COSINE = 0.9
#: Share of the pairs with exactly the least cosine that meet in some table. Closer pairs
#: meet more often.
RECALL = 0.995
#: Vectors that a bucket holds on average, and the most that meet in one task at once.
BUCKET_ROWS = 1500
BLOCK_ROWS = 3000
#: Standard errors that an estimate may be off before a link is lost.
ERRORS = 4.5
#: Vectors compared exactly at a time, and the share of likely pairs from which one product of all
#: of them is cheaper than one for each pair.
EXACT_ROWS = 256
DENSE = 0.05


def table_sizes(rows: int, least_cosine: float = LEAST_COSINE) -> tuple[int, int]:
    """Number of planes in a table and of tables, for ``rows`` vectors."""
    planes = min(30, max(1, round(math.log2(max(2, rows / BUCKET_ROWS)))))
    same_side = (1 - math.acos(least_cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - same_side)))


def rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors and their correction factors."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / math.sqrt(unit.shape[1])


def estimates(codes: np.ndarray, factors: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors (rows) with ``unit`` (columns), and each row's error bound."""
    size = unit.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    turned = (unit @ rotation(size)).astype(np.float32)
    found = (signs / (factors * math.sqrt(size)).astype(np.float32)[:, None]) @ turned.T
    lost = np.sqrt(np.maximum(0, 1 - factors**2)) / factors
    return found, ERRORS * lost / math.sqrt(max(1, size - 1)) + 1e-5


def close_pairs(
    left: np.ndarray, codes: np.ndarray, factors: np.ndarray, right: np.ndarray, least: float, same: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors whose cosine reaches ``least``.

    With ``same``, both sides hold the same vectors: each pair is then estimated from both
    sides and returned once.
    """
    found, bound = estimates(codes, factors, right)
    likely = found >= (least - bound)[:, None]
    if same:
        likely = np.triu(likely | likely.T, 1)
    pairs = []
    for at in range(0, len(left), EXACT_ROWS):
        part, rows = likely[at : at + EXACT_ROWS], left[at : at + EXACT_ROWS]
        if part.mean() > DENSE:
            a, b = np.nonzero(part & (rows @ right.T >= least))
        else:
            a, b = np.nonzero(part)
            near = np.einsum("ij,ij->i", rows[a], right[b]) >= least
            a, b = a[near], b[near]
        pairs.append((a + at, b))
    return tuple(np.concatenate(side) for side in zip(*pairs))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    # Scaled first, so that squares neither overflow nor vanish.
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _bytes(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _signed(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """``vectors`` with their binary code, its factor, and their bucket in each table."""
    added = "code binary, factor double, buckets binary, bucket array<int>"
    schema = T.StructType([*vectors.schema.fields, *T._parse_datatype_string(added).fields])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("size").to_numpy()
            for size in np.unique(sizes):
                batch = whole.filter(pa.array(sizes == size))
                unit = _matrix(batch.column("embedding"))
                codes, factors = binary_codes(unit)
                random = np.random.default_rng([int(size), 1])
                side = unit @ random.normal(size=(int(size), planes * tables)) > 0
                buckets = side.reshape(len(unit), tables, planes) @ (1 << np.arange(planes))
                buckets = buckets.astype("<i4")
                yield pa.RecordBatch.from_arrays([
                    *batch.columns,
                    pa.array([c.tobytes() for c in codes], pa.binary()),
                    pa.array(factors),
                    pa.array([b.tobytes() for b in buckets], pa.binary()),
                    pa.array(buckets.tolist(), pa.list_(pa.int32())),
                ], schema.names)

    return vectors.mapInArrow(sign, schema)


def _link_cell(cell: pa.Table) -> pa.Table:
    """Links within one block of a bucket, or between two: a count for every vector that
    has any, and the smallest vector it is connected with inside the cell."""
    first, second, table = (cell.column(c)[0].as_py() for c in ("first", "second", "table"))
    block = cell.column("block").to_numpy()
    ids, copies = cell.column("vec_id").to_numpy(), cell.column("copies").to_numpy()
    unit, codes = _matrix(cell.column("embedding")), _bytes(cell.column("code"), np.uint8)
    factors, buckets = cell.column("factor").to_numpy(), _bytes(cell.column("buckets"), "<i4")
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    a, b = close_pairs(unit[left], codes[left], factors[left], unit[right], LEAST_COSINE, first == second)
    a, b = left[a], right[b]
    # Pairs that meet in several tables are counted in the first.
    ok = ids[a] != ids[b]
    for earlier in range(table):
        ok &= buckets[a, earlier] != buckets[b, earlier]
    a, b = a[ok], b[ok]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    least = ids.copy()
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        if (least == before).all():
            break
    some = links > 0
    return pa.table({"vec_id": ids[some], "links": links[some].astype(np.int64), "least": least[some]})


def link_near_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``vectors`` has vec_id (an integer) and embedding. Vectors link when their cosine is at
    least ``LEAST_COSINE``; those of different lengths never do. Null, empty and zero vectors,
    vectors with null or non-finite parts, and rows without a vec_id have no links and are a
    component of their own. Equal vectors are compared once and all counted. Different
    vectors under one vec_id count as one node.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable & F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    distinct = stored(
        rows.where(F.col("embedding").isNotNull())
        .groupBy("embedding").agg(F.min("vec_id").cast("long").alias("vec_id"), F.count("*").alias("copies"))
        .withColumn("size", F.size("embedding")),
        "distinct-vectors",
    )
    planes, tables = table_sizes(distinct.count())
    signed = _signed(distinct, planes, tables).select("*", F.posexplode("bucket").alias("table", "side")).drop("bucket")
    signed = stored(signed, "vector-tables")
    bucket = ["size", "table", "side"]
    blocks = signed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")).where("blocks > 1")
    placed = signed.join(stored(blocks, "vector-blocks"), bucket, "left").select(
        *signed.columns, F.coalesce("blocks", F.lit(1)).alias("blocks"),
        F.pmod(F.xxhash64("vec_id", "code"), F.coalesce("blocks", F.lit(1))).alias("block"),
    )
    cells = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")).select(
        *signed.columns, "block",
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"),
    )
    found = stored(
        cells.groupBy(*bucket, "first", "second")
        .applyInArrow(_link_cell, "vec_id long, links long, least long"),
        "vector-links",
    )
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    counted = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_vector = stored(
        distinct.join(counted, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        ),
        "linked-vectors",
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(of_vector, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return link_near_vectors(read_table(spark, tables_dir, "embeddings"))


ship_by_value(__name__)
