"""Hard negatives: rows of another label that score just below an anchor's positives.

Every vector stores the mean and the deviation of its segments, which are runs of a few
components. For two vectors, the product of the means plus or minus the product of the
deviations bounds what a segment adds to their score. Coarse segments rule out pairs first, then
finer ones, and only the pairs that are left are scored exactly.

Anchors are packed into blocks and meet all rows in groups. A first search over a share of the
rows finds scores that the best rows are sure to reach, so the search over all rows returns few
others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.functions.executor import ship_by_value
from audience_engine.llm.common import stored

POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT = 30
MOST_PERCENT = 90
#: A component x becomes the whole number floor(STEPS * x).
STEPS = 256
#: Larger components would make scores overflow a 64-bit number.
LARGEST = 1 << 18

#: Components of the finest segments. Each coarser level joins ``JOINED`` segments.
SEGMENT = 2
JOINED = 4
LEVELS = 2
GROUP_ROWS = 1024
BLOCK_ANCHORS = 256
#: One group of rows in this many is searched first.
FIRST_SHARE = 8

LOWEST, HIGHEST = -(1 << 62), 1 << 62


def summary(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means (times the root of the segment's size) and deviations of the finest segments."""
    parts = numbers.reshape(len(numbers), -1, SEGMENT).astype(float)
    mean = parts.mean(2, keepdims=True)
    return mean[:, :, 0] * np.sqrt(SEGMENT), np.sqrt(((parts - mean) ** 2).sum(2))


def joined(means: np.ndarray, deviations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for segments that are ``JOINED`` times as long."""
    parts = means.reshape(len(means), -1, JOINED)
    whole = parts.sum(2) / np.sqrt(JOINED)
    squares = (parts**2).sum(2) + (deviations.reshape(parts.shape) ** 2).sum(2) - whole**2
    return whole, np.sqrt(np.maximum(0, squares))


def levels(numbers: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Summaries from the coarsest to the finest segments."""
    found = [summary(numbers)]
    for _ in range(LEVELS - 1):
        found.insert(0, joined(*found[0]))
    return found


def bounds(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The least and the highest score that each pair can have."""
    middle, around = left[0] @ right[0].T, left[1] @ right[1].T
    length = lambda s: np.sqrt((s[0] ** 2).sum(1) + (s[1] ** 2).sum(1))
    around += 1 + 1e-5 * np.outer(length(left), length(right))  # for rounded summaries
    return middle - around, middle + around


def scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products, in doubles where these can hold them."""
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(float) @ right.T.astype(float)).astype(np.int64)
    return left.astype(np.int64) @ right.T.astype(np.int64)


def best_rows(anchors: dict, rows: dict, same_label: bool, most: int) -> tuple[np.ndarray, ...]:
    """Anchor, range, row and score of the ``most`` best rows in every range of an anchor.

    ``anchors`` and ``rows`` hold ids, labels, numbers and summaries; an anchor also has the
    least and highest scores of its ranges. Rows that tie with the last one are returned too.
    """
    low, high = anchors["low"], anchors["high"]
    alive = (anchors["labels"][:, None] == rows["labels"]) == same_label
    alive &= anchors["ids"][:, None] != rows["ids"]
    alive &= (low <= high).any(1)[:, None]
    for of_anchors, of_rows in zip(anchors["levels"], rows["levels"], strict=True):
        a, r = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
        least, highest = bounds([s[a] for s in of_anchors], [s[r] for s in of_rows])
        possible = (highest >= low[a].min(1)[:, None]) & (least <= high[a].max(1)[:, None])
        alive[np.ix_(a, r)] &= possible
    a, r = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
    alive, score = alive[np.ix_(a, r)], scores(anchors["numbers"][a], rows["numbers"][r])
    found = []
    for place in range(low.shape[1]):
        fits = alive & (score >= low[a, place][:, None]) & (score <= high[a, place][:, None])
        if len(r) > most:
            last = np.partition(np.where(fits, score, LOWEST), len(r) - most, axis=1)[:, len(r) - most]
            fits &= score >= last[:, None]
        at, row = np.nonzero(fits)
        found.append((anchors["ids"][a[at]], np.full(len(at), place, np.int32), rows["ids"][r[row]], score[at, row]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Whole numbers, with zeros up to a whole number of the coarsest segments."""
    numbers = np.floor(STEPS * column.flatten().to_numpy(zero_copy_only=False).astype(float)).reshape(-1, width)
    if np.abs(numbers).max(initial=0) > STEPS * LARGEST:
        raise ValueError(f"a component is beyond {LARGEST}, so scores would overflow")
    missing = -width % (SEGMENT * JOINED ** (LEVELS - 1))
    return np.pad(numbers, ((0, 0), (0, missing))).astype("<i4")


GROUP = "first_id long, width int, ids binary, labels binary, numbers binary, means binary, deviations binary"
BLOCK = "first_id long, width int, ids binary, labels binary, numbers binary, low binary, high binary"


def _packed(vectors: DataFrame, size: int, schema: str) -> DataFrame:
    """``vectors`` with ``size`` of them in a row, apart for each width."""
    names = [c.split()[0] for c in schema.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            widths = whole.column("width").to_numpy()
            out = []
            for width in np.unique(widths):
                batch = whole.filter(pa.array(widths == width))
                ids = batch.column("vec_id").to_numpy().astype("<i8")
                numbers = _padded(batch.column("embedding"), int(width))
                columns = [ids, batch.column("label").to_numpy().astype("<i8"), numbers]
                if "low" in names:
                    columns += [batch.column(c).flatten().to_numpy().reshape(len(ids), -1) for c in ("low", "high")]
                else:
                    columns += [s.astype("<f4") for s in summary(numbers)]
                for at in range(0, len(ids), size):
                    out.append((ids[at], width, *[np.ascontiguousarray(c[at : at + size]).tobytes() for c in columns]))
            kinds = [pa.int64(), pa.int32(), *[pa.binary()] * (len(names) - 2)]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)

    return vectors.mapInArrow(pack, schema)


FOUND = "anchor_id long, place int, vec_id long, score long"


def _search(anchors: DataFrame, groups: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best rows in each range of every anchor, with their ``rank`` from 1.

    Every part of the groups gets a copy of all anchors. The copies are shuffled and never broadcast:
    together they are larger than the vectors, and Spark's estimate counts them as one.
    """
    parts = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    blocks = _packed(anchors, BLOCK_ANCHORS, BLOCK).select(
        "width", everywhere, *[F.col(c).alias(f"anchor_{c}") for c in ("ids", "labels", "numbers", "low", "high")]
    )
    cells = groups.withColumn("part", F.pmod(F.xxhash64("first_id"), F.lit(parts)).cast("int")).join(
        blocks.hint("merge"), ["width", "part"]
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                read = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
                ids, own = read("ids", "<i8"), read("anchor_ids", "<i8")
                finest = [read(name, "<f4").astype(float).reshape(len(ids), -1) for name in ("means", "deviations")]
                summaries = [finest]
                for _ in range(LEVELS - 1):
                    summaries.insert(0, joined(*summaries[0]))
                numbers = read("anchor_numbers", "<i4").reshape(len(own), -1)
                anchors = {"ids": own, "labels": read("anchor_labels", "<i8"), "numbers": numbers,
                           "levels": levels(numbers), "low": read("anchor_low", "<i8").reshape(len(own), -1),
                           "high": read("anchor_high", "<i8").reshape(len(own), -1)}
                rows = {"ids": ids, "labels": read("labels", "<i8"), "levels": summaries,
                        "numbers": read("numbers", "<i4").reshape(len(ids), -1)}
                found = best_rows(anchors, rows, same_label, most)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], [c.split()[0] for c in FOUND.split(", ")])

    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return cells.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _best(anchors: DataFrame, groups: DataFrame, same_label: bool, most: int, job: str) -> DataFrame:
    """``_search`` over all groups, after a share of them has shown which scores are too low."""
    first = groups.where(F.pmod(F.xxhash64(F.lit(1), "first_id"), F.lit(FIRST_SHARE)) == 0)
    reached = _search(anchors, first, same_label, most).where(F.col("rank") == most)
    floors = reached.groupBy("anchor_id").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("floors"))
    raised = F.transform("low", lambda x, i: F.greatest(x, F.try_element_at("floors", i)))
    anchors = anchors.join(floors.withColumnRenamed("anchor_id", "vec_id"), "vec_id", "left").withColumn("low", raised)
    return stored(_search(anchors.drop("floors"), groups, same_label, most), job)


def mine_hard_negatives(vectors: DataFrame, anchors: Column) -> DataFrame:
    """The best negatives for each of the best positives of every anchor.

    ``vectors`` has vec_id, label (integers) and embedding; ``anchors`` says which of them are
    anchors. A score is the inner product of two vectors in whole numbers. An anchor's positives
    are the ``POSITIVES`` best other rows of its label. The negatives of a positive are the
    ``NEGATIVES`` best rows of other labels that score between ``LEAST_PERCENT`` and
    ``MOST_PERCENT`` of it. Ties go to the smaller vec_id. Rows with a null id, label or vector, an
    empty vector, or null or non-finite components take no part. Vectors of different widths never
    meet. Of rows with the same vec_id, the smallest by label and vector counts. Components beyond
    ``LARGEST`` raise an error. Columns: ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
        .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row"))
        .select("vec_id", "row.*", F.size("row.embedding").alias("width"))
    )
    groups = stored(_packed(rows, GROUP_ROWS, GROUP), "vector-segments")
    chosen = stored(rows.where(anchors), "anchors")
    bound = lambda value: F.array(F.lit(value).cast("long"))
    every = chosen.withColumn("low", bound(LOWEST)).withColumn("high", bound(HIGHEST))
    positives = _best(every, groups, True, POSITIVES, "positives").select(
        "anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"),
        F.col("score").alias("positive_score"),
    )
    # A range for each positive. Anchors with fewer get ranges that nothing can reach.
    score = lambda i: F.try_element_at("scores", F.lit(i))
    limit = lambda i, percent, rounded: rounded(score(i) * percent / 100).cast("long")
    ranges = positives.groupBy("anchor_id").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "positive_score"))).alias("scores")
    ).select(
        F.col("anchor_id").alias("vec_id"),
        F.array(*[F.coalesce(limit(i, LEAST_PERCENT, F.ceil), F.lit(HIGHEST)) for i in range(POSITIVES)]).alias("low"),
        F.array(*[F.coalesce(limit(i, MOST_PERCENT, F.floor), F.lit(LOWEST)) for i in range(POSITIVES)]).alias("high"),
    )
    negatives = _best(chosen.join(ranges, "vec_id"), groups, False, NEGATIVES, "hard-negatives")
    return positives.join(negatives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )


ship_by_value(__name__)
