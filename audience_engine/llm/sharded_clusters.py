"""K-means over vectors that are cut into blocks of columns.

A vector's components are whole numbers, so every sum is exact and the result doesn't depend
on how the data are partitioned. In each round, tasks compute the distances of their column
blocks to the same columns of the centroids. The partial distances of a group of vectors are
added up by key, and the smallest sum names the cluster. Every column block then averages its
own columns of the new centroids.

The blocks are written once, in buckets by their group of vectors. Later rounds join the
clusters to them without moving the blocks again. The centroids are the only state that passes
through the driver: their number and width are parameters and don't grow with the data.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import read_table, stored
from audience_engine.sources.workspace import new_work_dir

WIDTH = 64
CLUSTERS = 40
ROUNDS = 5
#: A component x becomes the whole number floor(STEPS * x).
STEPS = 256
#: Columns of a block, and vectors that share one row of the stored blocks.
BLOCK_COLUMNS = 32
GROUP_ROWS = 1024
#: Larger components would make squared distances overflow a 64-bit number.
LARGEST = 1 << 18
#: The start of the text whose hash orders the vectors for the first centroids.
SEED = "2:"

BLOCK = "first_row long, start int, ids binary, numbers binary"


def usable(embedding: str, width: int) -> Column:
    """Whether a vector has ``width`` components, none of them null or non-finite."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) == width) & finite, F.lit(False))


def whole_numbers(column: pa.Array, width: int) -> np.ndarray:
    numbers = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    if len(numbers) and np.abs(numbers).max() > STEPS * LARGEST:
        raise ValueError(f"a component is beyond {LARGEST}, so distances would overflow")
    return numbers.astype(np.int64).reshape(len(column), width)


def _blocks(vectors: DataFrame, width: int, name: str) -> DataFrame:
    """Every group of vectors as one row for each column block, in the new table ``name``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch.column("embedding"), width).astype("<i4")
            ids, rows = batch.column("vec_id").to_numpy().astype("<i8"), batch.column("row").to_numpy()
            out = []
            for at in range(0, len(ids), GROUP_ROWS):
                part = slice(at, at + GROUP_ROWS)
                for start in range(0, width, BLOCK_COLUMNS):
                    columns = np.ascontiguousarray(numbers[part, start : start + BLOCK_COLUMNS])
                    out.append((rows[at], start, ids[part].tobytes() if start == 0 else None, columns.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                ["first_row", "start", "ids", "numbers"],
            )

    spark = vectors.sparkSession
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), "embedding")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.mapInArrow(cut, BLOCK).repartition(buckets, "first_row")
        .write.bucketBy(buckets, "first_row").sortBy("first_row")
        .option("path", new_work_dir(spark, "vector-blocks")).saveAsTable(name)
    )
    return spark.table(name)


def _smallest_type(numbers: np.ndarray) -> bytes:
    """Whole numbers of at least 0 in as few bytes as the largest needs."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes()


def _read(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64)


def _partial_distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Distances of every block's vectors to the same columns of the centroids.

    The least of each vector is kept apart, so that the others are small numbers.
    """
    clusters = len(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            least, above = [], []
            for start, data in zip(batch.column("start").to_pylist(), batch.column("numbers")):
                own = centroids[:, start : start + BLOCK_COLUMNS]
                x = np.frombuffer(data.as_buffer(), "<i4").astype(np.int64).reshape(-1, own.shape[1])
                squares = (x**2).sum(1)[:, None] + (own**2).sum(1) - 2 * (x @ own.T)
                least.append(squares.min(1).astype("<i8").tobytes())
                above.append(_smallest_type(squares - squares.min(1)[:, None]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("first_row"), pa.array(least, pa.binary()), pa.array(above, pa.binary())],
                ["first_row", "least", "above"],
            )

    partial = blocks.select("first_row", "start", "numbers").mapInArrow(
        measure, "first_row long, least binary, above binary"
    )

    def nearest(group: pa.Table) -> pa.Table:
        total = 0
        for least, above in zip(group.column("least").to_pylist(), group.column("above").to_pylist()):
            own = np.frombuffer(least, "<i8")
            total = total + own[:, None] + _read(above, len(own) * clusters).reshape(-1, clusters)
        cluster = total.argmin(1)
        return pa.table({
            "first_row": group.column("first_row")[:1],
            "clusters": pa.array([cluster.astype("<i4").tobytes()], pa.binary()),
            "distances": pa.array([total.min(1).astype("<i8").tobytes()], pa.binary()),
        })

    return partial.groupBy("first_row").applyInArrow(nearest, "first_row long, clusters binary, distances binary")


def _moved(blocks: DataFrame, placed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after every column block has averaged its own columns."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros_like(centroids)
        for batch in batches:
            starts = batch.column("start").to_pylist()
            for start, numbers, clusters in zip(starts, batch.column("numbers"), batch.column("clusters")):
                cluster = np.frombuffer(clusters.as_buffer(), "<i4")
                x = np.frombuffer(numbers.as_buffer(), "<i4").reshape(len(cluster), -1)
                own = slice(start, start + x.shape[1])
                np.add.at(sums[:, own], cluster, x)
                counts[:, own] += np.bincount(cluster, minlength=len(centroids))[:, None]
        cluster, column = np.nonzero(counts)
        columns = [cluster, column, sums[cluster, column], counts[cluster, column]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cluster", "place", "total", "members"])

    joined = blocks.select("first_row", "start", "numbers").join(placed.select("first_row", "clusters"), "first_row")
    sums = joined.mapInArrow(add_up, "cluster long, place long, total long, members long")
    means = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
    rounded_down = F.expr("(total - pmod(total, members)) div members")
    new = means.select("cluster", "place", rounded_down.alias("mean")).toArrow()
    moved = centroids.copy()
    moved[new.column("cluster").to_numpy(), new.column("place").to_numpy()] = new.column("mean").to_numpy()
    return moved


def first_centroids(vectors: DataFrame, clusters: int, width: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    order = F.sha2(F.concat(F.lit(SEED), F.col("vec_id").cast("string")), 256)
    found = vectors.orderBy(order, "embedding").limit(clusters).select("embedding").toArrow()
    return whole_numbers(found.column(0).combine_chunks(), width)


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH
) -> DataFrame:
    """``vec_id``, ``cluster``, its squared ``distance``, the sums of these over the cluster and
    over all vectors, and a hash of the cluster's centroid.

    ``vectors`` has vec_id (an integer) and embedding. Vectors without an id, vectors of another
    width and those with null or non-finite components are left out. Ties go to the smaller cluster number, a
    cluster without vectors keeps its centroid, and repeated rows each count. With fewer vectors
    than clusters, each starts a cluster. Components beyond ``LARGEST`` raise an error.
    """
    spark = vectors.sparkSession
    kept = vectors.where(F.col("vec_id").isNotNull() & usable("embedding", width)).select("vec_id", "embedding")
    centroids = first_centroids(kept, clusters, width)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    name = f"vector_blocks_{uuid.uuid4().hex}"
    blocks = _blocks(kept, width, name)
    for _ in range(rounds):
        centroids = _moved(blocks, _partial_distances(blocks, centroids), centroids)
    ids = blocks.where("start = 0").select("first_row", "ids")
    placed = stored(_members(ids.join(_partial_distances(blocks, centroids), "first_row")), "clustered-vectors")
    # The table's files stay, as other results do. Only its name goes.
    spark.sql(f"DROP TABLE {name}")
    sums = {r["cluster"]: r["s"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    of_cluster = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return placed.join(F.broadcast(of_cluster), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])


RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string")


def _members(groups: DataFrame) -> DataFrame:
    """A row for every vector of the stored groups."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"ids": "<i8", "clusters": "<i4", "distances": "<i8"}
        for batch in batches:
            columns = [
                np.frombuffer(b"".join(batch.column(name).to_pylist()), kind) for name, kind in kinds.items()
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "cluster", "distance"])

    return groups.select("ids", "clusters", "distances").mapInArrow(rows, "vec_id long, cluster int, distance long")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))


ship_by_value(__name__)
